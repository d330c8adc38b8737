"""Declared schemas of the raw tables and a by-name loader.

Schemas are declared, never inferred.  Parquet binds columns by name, and the
loader fails, naming them, when required columns are missing; extra columns
are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlens.session import table_path

_S, _I, _D, _B = T.StringType(), T.IntegerType(), T.DateType(), T.BooleanType()
_M, _TS, _L = T.DecimalType(18, 2), T.TimestampType(), T.LongType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS = {
    "products": _schema(
        ("product_id", _S), ("name", _S), ("category", _S), ("subcategory", _S),
        ("price", _I), ("replenishment_days", _I), ("is_premium", _B)),
    "shoppers": _schema(
        ("customer_id", _S), ("name", _S), ("email", _S), ("phone", _S), ("age", _I), ("gender", _S),
        ("city", _S), ("state", _S), ("persona", _S), ("join_date", _D), ("customer_since_month", _S),
        ("preferred_channel", _S), ("source", _S), ("is_story_customer", _B), ("story_customer_id", _S)),
    "showcase_cohort": _schema(
        ("story_customer_id", _S), ("customer_id", _S), ("story_type", _S), ("journey_stage", _S),
        ("primary_category_interest", _S), ("secondary_category_interest", _S),
        ("engagement_level", _S), ("story_summary", _S)),
    "order_lines": _schema(
        ("order_id", _S), ("customer_id", _S), ("order_date", _S), ("product_id", _S), ("quantity", _I),
        ("unit_price", _M), ("discount_pct", _I), ("final_price", _M), ("channel", _S),
        ("payment_method", _S), ("is_story_customer", _I), ("story_customer_id", _S)),
    "goal_requests": _schema(
        ("goal_id", _S), ("goal", _S), ("audience_strategy", _S), ("audience_size", _I),
        ("requested_at", _TS)),
    "sent_messages": _schema(
        ("communication_id", _S), ("campaign_id", _S), ("customer_id", _S), ("channel", _S),
        ("campaign_type", _S), ("message", _S), ("status", _S), ("retry_count", _I), ("created_at", _TS)),
    "receipt_callbacks": _schema(
        ("communication_id", _S), ("campaign_id", _S), ("event", _S), ("event_timestamp", _S),
        ("received_at", _TS)),
    "goal_callbacks": _schema(
        ("goal_id", _S), ("recipient_no", _L), ("event", _S), ("event_at", _TS)),
}

# Columns a job cannot run without.
REQUIRED = {
    "products": ("product_id", "name", "category"),
    "shoppers": ("customer_id", "persona", "join_date", "preferred_channel", "is_story_customer", "story_customer_id"),
    "showcase_cohort": ("story_customer_id", "customer_id", "story_type", "journey_stage", "engagement_level"),
    "order_lines": ("order_id", "customer_id", "order_date", "product_id", "quantity", "unit_price",
                    "discount_pct", "final_price", "channel", "payment_method"),
    "goal_requests": ("goal_id", "goal", "audience_strategy", "audience_size"),
    "sent_messages": ("communication_id", "campaign_id", "customer_id", "channel", "campaign_type",
                      "message", "status", "retry_count", "created_at"),
    "receipt_callbacks": ("communication_id", "campaign_id", "event", "event_timestamp", "received_at"),
    "goal_callbacks": ("goal_id", "recipient_no", "event", "event_at"),
}

LEDGER_SCHEMA = _schema(
    ("receipt_id", _S), ("communication_id", _S), ("campaign_id", _S), ("event", _S), ("event_timestamp", _TS))


class MissingColumnsError(ValueError):
    """A table lacks columns that a job requires."""


def require_columns(columns, table: str, required=None) -> None:
    """Fail, naming them, when required columns are absent."""
    need = REQUIRED[table] if required is None else required
    missing = [c for c in need if c not in set(columns)]
    if missing:
        raise MissingColumnsError(f"{table} is missing required columns: {', '.join(missing)}")


def read_table(spark: SparkSession, base_dir: str, name: str, checked: bool = False) -> DataFrame:
    """Read one raw table by column name with its declared types.

    Unless ``checked``, the stored columns are first compared with the
    required ones; optional columns absent from the files read as null.
    """
    path = table_path(base_dir, name)
    if not checked:
        require_columns(spark.read.parquet(path).columns, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """Lazy access to the raw tables of one data folder; each table's columns are checked once."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._checked = set()

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        df = read_table(self.spark, self.base_dir, name, checked=name in self._checked)
        self._checked.add(name)
        return df
