"""Delivery-receipt ledger: normalise callbacks, quarantine bad ones, key and de-duplicate.

The same expressions serve the batch jobs and their streaming twins, so a
stream and a batch over the same callbacks agree row for row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.config import EVENT_STAGES, Namespaces
from marketlens.functions import blank_to_null, content_key, half_up_ratio, parse_instant, strip_blanks

LEDGER_COLUMNS = ("receipt_id", "communication_id", "campaign_id", "event", "event_timestamp")
EVENTS = tuple(e for e, _ in EVENT_STAGES)


def stage_rank(event: Column) -> Column:
    expr = F.lit(None).cast("int")
    for name, rank in reversed(EVENT_STAGES):
        expr = F.when(event == name, F.lit(rank)).otherwise(expr)
    return expr


def normalise_callbacks(callbacks: DataFrame, ns: Namespaces = Namespaces()) -> DataFrame:
    """Trimmed fields, upper-case event, parsed time, receipt id and a reject reason (null when valid)."""
    comm = strip_blanks("communication_id")
    camp = strip_blanks("campaign_id")
    event = F.upper(strip_blanks("event"))
    text = strip_blanks("event_timestamp")
    df = callbacks.withColumns({
        "communication_id": comm, "campaign_id": camp, "event": event, "time_text": text,
    }).withColumn("event_timestamp", parse_instant(F.col("time_text")))

    def blank(name: str) -> Column:  # of a field that is trimmed already
        return F.col(name).isNull() | (F.col(name) == "")
    reason = (F.when(blank("communication_id"), F.lit("BLANK_COMMUNICATION_ID"))
              .when(blank("campaign_id"), F.lit("BLANK_CAMPAIGN_ID"))
              .when(blank("event"), F.lit("BLANK_EVENT"))
              .when(~F.col("event").isin(*EVENTS), F.lit("UNKNOWN_EVENT"))
              .when(blank("time_text"), F.lit("BLANK_TIMESTAMP"))
              .when(F.col("event_timestamp").isNull(), F.lit("BAD_TIMESTAMP")))
    rid = content_key("RCPT-", 20, ns.keys, F.lit("RECEIPT"), F.col("communication_id"), F.col("campaign_id"),
                      F.col("event"), F.col("time_text"))
    return df.withColumns({"reject_reason": reason, "receipt_id": F.when(reason.isNull(), rid)})


def valid_receipts(normalised: DataFrame) -> DataFrame:
    return normalised.where(F.col("reject_reason").isNull()).select(*LEDGER_COLUMNS)


def quarantined(normalised: DataFrame) -> DataFrame:
    return normalised.where(F.col("reject_reason").isNotNull())


def receipt_ledger(callbacks: DataFrame, ns: Namespaces = Namespaces()) -> DataFrame:
    """One row per distinct receipt id.

    Every ledger field is a function of the hashed content, so repeated and
    re-delivered callbacks collapse in a hash-based ``distinct``.
    """
    return valid_receipts(normalise_callbacks(callbacks, ns)).distinct()


def new_receipts(candidates: DataFrame, held: DataFrame) -> DataFrame:
    """Receipts whose id the ledger does not hold yet (old rows are never touched)."""
    return candidates.join(held.select("receipt_id"), "receipt_id", "left_anti").select(*LEDGER_COLUMNS)


# A status key is one whole number: the stage in its highest bits, then microseconds since the year 0, then FAILED.
_TIME_BITS, _YEAR_0 = 59, 62_167_219_200_000_000


def status_key() -> Column:
    """A number that orders receipts by stage, then time, then FAILED over DELIVERED.

    A largest number is found by hash aggregates alone, where a largest struct would need sorted rows.
    """
    time = F.unix_micros("event_timestamp") + F.lit(_YEAR_0)
    return (F.shiftleft(stage_rank(F.col("event")).cast("long"), _TIME_BITS + 1)
            .bitwiseOR(F.shiftleft(time, 1)).bitwiseOR((F.col("event") == "FAILED").cast("long")))


def status_of(statuses: DataFrame) -> DataFrame:
    """(communication_id, status, stage_rank, status_at) from each message's largest ``status_key``."""
    key = F.col("status_key")
    rank = F.shiftright(key, _TIME_BITS + 1).cast("int")
    status = F.lit(None).cast("string")
    for name, stage in EVENT_STAGES:
        failed = F.lit(int(name == "FAILED")).cast("long")
        status = F.when((rank == stage) & (key.bitwiseAND(F.lit(1).cast("long")) == failed), F.lit(name)).otherwise(status)
    time = F.shiftright(key, 1).bitwiseAND(F.lit((1 << _TIME_BITS) - 1)) - F.lit(_YEAR_0)
    return statuses.select("communication_id", status.alias("status"), rank.alias("stage_rank"), F.timestamp_micros(time).alias("status_at"))


def latest_status(ledger: DataFrame) -> DataFrame:
    """Furthest stage per message; arrival order never matters and a later, lower stage never lowers it."""
    return status_of(ledger.groupBy("communication_id").agg(F.max(status_key()).alias("status_key")))


def event_distribution(ledger: DataFrame) -> DataFrame:
    """Receipts, share and distinct messages per event, plus a total row with a null event."""
    measures = [F.count(F.lit(1)).alias("receipts"), F.countDistinct("communication_id").alias("messages")]
    per = ledger.groupBy("event").agg(*measures)
    whole = ledger.agg(*measures).select(F.lit(None).cast("string").alias("event"), "*")
    all_receipts = ledger.agg(F.count(F.lit(1))).scalar()
    return per.unionByName(whole).select(
        "event", F.col("receipts").cast("long"),
        F.coalesce(half_up_ratio(F.col("receipts") * 100, all_receipts, 2), F.lit(0.0)).alias("share_pct"),
        F.col("messages").cast("long"))


def trace_item() -> Column:
    """One step of a message's path; sorting the steps orders them by time, then stage, then name."""
    return F.struct(F.col("event_timestamp").alias("ts"), stage_rank(F.col("event")).alias("rank"),
                    F.col("event").alias("event"))


def trace_path(steps: Column) -> Column:
    """The events of a list of steps in path order, joined by ' > '."""
    return F.array_join(F.transform(F.array_sort(steps), lambda x: x["event"]), " > ")


def event_traces(ledger: DataFrame) -> DataFrame:
    """Ordered event path (time, stage, name) and receipt count per message."""
    return (ledger.groupBy("communication_id").agg(F.collect_list(trace_item()).alias("_p"),
                                                   F.count(F.lit(1)).alias("events"))
            .select("communication_id", trace_path(F.col("_p")).alias("path"), F.col("events").cast("long")))
