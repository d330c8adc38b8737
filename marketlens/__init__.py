"""marketlens: customer intelligence, campaign targeting and delivery measurement on Spark.

Every operator is a DataFrame-to-DataFrame function built from Spark's own
expressions, so Catalyst can prune, push down and fuse the work.  The
``plans`` package wires operators into the jobs a data team runs; the
``streaming`` package holds the Structured Streaming twins of the receipt jobs.
"""

__version__ = "0.1.0"
