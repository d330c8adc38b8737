"""Operators that prepare text and embeddings for training language models.

Nothing else in the library imports this subpackage.  Every operator takes DataFrames and returns one; ``jobs`` holds
one function of (spark, data folder) per published result.
"""
