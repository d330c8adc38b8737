"""Ingest of delivery callbacks that arrive as files in a landing folder.

The stream keeps its progress in a checkpoint folder and can be stopped and restarted at any point.  Each batch is
appended to the ledger store, which knows by event date what it already holds.  So no state is kept in memory, however
long the stream runs and however late a callback comes, and a replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlens.config import Namespaces
from marketlens.operators import receipts as rc
from marketlens.sources.ledger import append_receipts
from marketlens.sources.tables import SCHEMAS

# Landed files one micro-batch may take: large enough that a busy landing folder is drained in few batches,
# bounded so one batch never has to list and read the whole backlog at once.
FILES_PER_BATCH = 1000


def callback_stream(spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Raw callbacks read as a stream from the landing folder, oldest files first."""
    return (spark.readStream.schema(SCHEMAS["receipt_callbacks"]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def start_ledger_ingest(spark: SparkSession, landing: str, ledger: str, quarantine: str, checkpoint: str,
                        ns: Namespaces = Namespaces(), available_now: bool = True,
                        files_per_batch: int = FILES_PER_BATCH) -> list[StreamingQuery]:
    """Start the ledger and quarantine streams; returns both queries."""
    normalised = rc.normalise_callbacks(callback_stream(spark, landing, files_per_batch), ns)

    def append(batch: DataFrame, _: int) -> None:
        append_receipts(spark, ledger, batch)

    writers = {
        "ledger": rc.valid_receipts(normalised).writeStream.foreachBatch(append),
        "quarantine": rc.quarantined(normalised).writeStream.format("parquet").outputMode("append").option("path", quarantine),
    }
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return [writer.option("checkpointLocation", f"{checkpoint}/{name}").trigger(**trigger).start() for name, writer in writers.items()]
