"""Interchange jobs: by-name text loads with required columns; exact round trips of manifests, ledgers, plans, affinity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import clean_upper, strip_blanks, blank_to_null
from marketlens.operators import affinity as af
from marketlens.operators.features import FEATURE_COLUMNS
from marketlens.operators.orders import DATE_FORMAT, distinct_shoppers, valid_order_lines
from marketlens.operators.receipts import LEDGER_COLUMNS
from marketlens.operators.scoring import INTELLIGENCE_COLUMNS
from marketlens.plans.affinity import BASKET_COLUMNS
from marketlens.plans.campaigns import CampaignModel
from marketlens.plans.customers import CustomerModel
from marketlens.plans.measurement import ledger_of
from marketlens.session import materialiser, rebalanced, work_path
from marketlens.sources import textfiles as tx
from marketlens.sources.ledger import append_receipts, read_ledger
from marketlens.sources.tables import REQUIRED, SCHEMAS, Tables

NEIGHBOURS_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("neighbours", T.ArrayType(T.StructType([
        T.StructField("rank", T.IntegerType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("co_purchase_count", T.LongType())]))),
])
PLAN_SCHEMA = T.StructType([
    T.StructField("goal_id", T.StringType()), T.StructField("campaign_name", T.StringType()),
    T.StructField("goal_type", T.StringType()), T.StructField("recommended_channel", T.StringType()),
    T.StructField("recommended_offer", T.StringType()), T.StructField("message_theme", T.StringType()),
    T.StructField("audience_size", T.LongType()), T.StructField("success_metric", T.StringType()),
    T.StructField("execution_reason", T.StringType()), T.StructField("campaign_type", T.StringType()),
])

# What an export of each master table must hold to be of use.
MASTER_REQUIRED = {
    "shoppers": ("customer_id", "persona", "join_date", "is_story_customer", "story_customer_id"),
    "products": ("product_id", "category"),
    "showcase_cohort": ("customer_id", "story_customer_id", "story_type", "journey_stage", "engagement_level"),
}


def load_order_lines_text(raw: DataFrame) -> DataFrame:
    """Type text order lines by column name: trimmed ids, upper-cased channel, parsed date and ``parse_ok``.

    Missing required columns fail the load, naming them.  A required value
    that has text but does not parse sets ``parse_ok`` to false; no row is
    dropped.
    """
    required = REQUIRED["order_lines"]
    tx.typed_by_name(raw, SCHEMAS["order_lines"], "order_lines", required)
    checks = []
    for name in required:
        dtype = SCHEMAS["order_lines"][name].dataType
        text = blank_to_null(raw[name]) if name in raw.columns else F.lit(None)
        if name == "order_date":
            parsed = F.try_to_date(name, DATE_FORMAT)
        elif isinstance(dtype, T.StringType):
            continue
        else:
            parsed = text.try_cast(dtype)
        checks.append(text.isNull() | parsed.isNotNull())
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    return raw.select(
        strip_blanks("order_id").alias("order_id"), strip_blanks("customer_id").alias("customer_id"),
        strip_blanks("product_id").alias("product_id"),
        F.try_to_date("order_date", DATE_FORMAT).alias("order_date"),
        clean_upper("channel").alias("channel"), ok.alias("parse_ok"))


def load_order_lines_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load order lines exported as text with a header, whatever the column order, and type them by name."""
    return load_order_lines_text(tx.read_csv_strings(spark, path))


def load_master_text(raw: DataFrame, table: str) -> DataFrame:
    """Type one master table's text by column name; missing required columns fail the load, naming them.

    Customer and product ids are trimmed of blanks and tabs, other text stays as it is, and empty text is null.
    """
    typed = tx.typed_by_name(raw, SCHEMAS[table], table, MASTER_REQUIRED[table])
    text = {f.name: F.col(f.name) for f in SCHEMAS[table].fields if isinstance(f.dataType, T.StringType)}
    text |= {c: strip_blanks(c) for c in ("customer_id", "product_id") if c in text}
    return typed.withColumns({name: F.when(value != "", value) for name, value in text.items()})


def column_report(table: DataFrame, name: str) -> DataFrame:
    """Rows, non-null values and distinct values of each column.

    Equal values are counted together before they are counted per column, so a value in most rows costs no more.
    """
    spark = table.sparkSession
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in table.columns])
    values = (table.select(F.explode(cells).alias("cell")).groupBy("cell.column_name", "cell.value")
              .agg(F.count(F.lit(1)).alias("n")))
    counts = values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"),
        F.count("value").alias("distinct_values"))
    # an empty table has a row for each of its columns too
    columns = spark.createDataFrame([(c,) for c in table.columns], "column_name string")
    return columns.join(counts, "column_name", "left").select(
        F.lit(name).alias("table_name"), "column_name",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("row_count", "filled", "distinct_values")])


def load_master_data(spark: SparkSession, text_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load shoppers, products and the showcase cohort from headed text, write them typed and report their columns.

    ``text_dir`` holds a folder for each table.  Every table's header is checked before any is written.
    """
    out = out_dir or work_path(spark, "master-data")
    loaded = {t: load_master_text(tx.read_csv_export(spark, f"{text_dir}/{t}"), t) for t in MASTER_REQUIRED}
    report = None
    for name, table in loaded.items():
        path = f"{out}/{name}.parquet"
        table.write.mode("overwrite").parquet(path)
        rows = column_report(spark.read.schema(table.schema).parquet(path), name)
        report = rows if report is None else report.unionByName(rows)
    return report


def customer_tables_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export customer features and intelligence as text and return both as read back, one row per customer.

    They go to the folders customer_features and customer_intelligence of ``out_dir``, in place of an earlier export.
    """
    out = out_dir or work_path(spark, "customer-tables")
    model = CustomerModel(spark, base_dir)
    back = {}
    for name, table in (("customer_features", model.frame().select(*FEATURE_COLUMNS)),
                        ("customer_intelligence", model.scored().select(*INTELLIGENCE_COLUMNS))):
        tx.write_csv(table, f"{out}/{name}", mode="overwrite")
        back[name] = tx.read_csv_strict(spark, f"{out}/{name}", table.schema)
    features = back["customer_features"].select("customer_id", "persona", "recency_days", "frequency", "monetary",
                                                "avg_order_value", "favorite_category")
    decisions = back["customer_intelligence"].select(
        "customer_id", "segment", "churn_risk", "clv_tier", "recommended_offer", "recommended_channel", "campaign_priority",
        "decision_reason")
    return features.join(decisions, "customer_id")


def manifest_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the manifest as fully quoted CSV, one folder per campaign, and read it back strictly."""
    path = work_path(spark, "manifest-text")
    manifest = Tables(spark, base_dir).sent_messages
    tx.write_csv(manifest, path, partition_by=["campaign_id"])
    # a declared type keeps ids such as 007; a blank id has the folder of nulls, and no message lacks an id
    back = tx.read_csv_strict(spark, path, SCHEMAS["sent_messages"]).withColumn("campaign_id", F.coalesce("campaign_id", F.lit("")))
    return back.select(*[f.name for f in SCHEMAS["sent_messages"].fields])


def receipt_ledger_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the ledger in two appends to a fresh location and read it back."""
    path = work_path(spark, "ledger-roundtrip")
    if not read_ledger(spark, path).isEmpty():
        raise RuntimeError(f"a ledger location that does not exist yet should read as empty: {path}")
    ledger = materialiser(spark, "ledger")(ledger_of(spark, base_dir))
    half = F.pmod(F.xxhash64("receipt_id"), F.lit(2)) == 0
    append_receipts(spark, path, ledger.where(half))
    append_receipts(spark, path, ledger.where(~half))
    return read_ledger(spark, path).select(*LEDGER_COLUMNS)


def table_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export distinct valid order lines as text (replacing any earlier export) and read them back as strings."""
    path = work_path(spark, "order-export")
    t = Tables(spark, base_dir)
    lines = valid_order_lines(t.order_lines, ("order_id", "customer_id", "order_date", "product_id", "quantity", "final_price"))
    shoppers = distinct_shoppers(t.shoppers, ["customer_id"])
    export = (lines.join(shoppers, "customer_id", "left_semi")
              .select("order_id", "customer_id", F.date_format("order_day", "yyyy-MM-dd").alias("order_date"),
                      "product_id", F.col("final_price").cast("string").alias("final_price")))
    tx.write_csv(export, path, mode="overwrite")
    return tx.read_csv_strings(spark, path).select("order_id", "customer_id", "order_date", "product_id", "final_price")


def audience_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write audiences partitioned by goal type, replacing only the goal types written, and read them back."""
    path = work_path(spark, "audiences")
    m = CampaignModel(spark, base_dir)
    rows = (m.selection().join(m.resolved().select("goal_id", F.col("run_type").alias("goal_type")), "goal_id")
            .select("goal_type", "goal_id", "customer_id", "selection_score", "campaign_priority"))
    rows = materialiser(spark, "audience-rows")(rows)
    def writer(df: DataFrame) -> None:
        (rebalanced(df, ["goal_type"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("goal_type").parquet(path))

    writer(rows)
    first_type = rows.select(F.min("goal_type")).first()[0]
    if first_type is not None:
        writer(rows.where(F.col("goal_type") == first_type))
    return spark.read.parquet(path).select("goal_type", "goal_id", "customer_id", "selection_score", "campaign_priority")


def plan_json_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store plans as JSON documents per campaign type and read them back with the declared schema."""
    path = work_path(spark, "plans")
    plans = CampaignModel(spark, base_dir).plans()
    tx.write_json(plans, path, partition_by=["campaign_type"])
    back = tx.read_json(spark, path, PLAN_SCHEMA)
    return back.select("goal_id", "campaign_type", "campaign_name", "recommended_channel", "recommended_offer",
                       "audience_size")


def affinity_json_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write nested affinity records as JSON lines and reload them; an absent location reads empty."""
    path = work_path(spark, "affinity-json")
    if not tx.read_json(spark, path, NEIGHBOURS_SCHEMA, missing_ok=True).isEmpty():
        raise RuntimeError(f"an affinity location that does not exist yet should read as empty: {path}")
    t = Tables(spark, base_dir)
    nested = af.affinity_nested(af.affinity_top_n(
        af.copurchase_pairs(valid_order_lines(t.order_lines, BASKET_COLUMNS)), t.products))
    tx.write_json(nested, path)
    return tx.read_json(spark, path, NEIGHBOURS_SCHEMA, missing_ok=True)


def load_intelligence(text_rows: DataFrame) -> DataFrame:
    """Reloaded intelligence: trimmed values, upper-case tiers, the first row (smallest ``seq``) per customer."""
    if text_rows.isEmpty():
        raise ValueError("the intelligence table is empty")
    cols = ["segment", "churn_risk", "clv_tier", "campaign_priority", "recommended_channel", "recommended_offer"]
    cleaned = text_rows.select(
        strip_blanks("customer_id").alias("customer_id"), "seq",
        *[(F.upper(strip_blanks(c)) if c in ("churn_risk", "clv_tier", "campaign_priority") else strip_blanks(c)).alias(c)
          for c in cols])
    first = cleaned.groupBy("customer_id").agg(F.min_by(F.struct(*cols), F.col("seq")).alias("r"))
    return first.select("customer_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def intelligence_load_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the intelligence table as text, read it back in file order and keep one row per customer."""
    path = work_path(spark, "intelligence-text")
    intel = CustomerModel(spark, base_dir).columns(*INTELLIGENCE_COLUMNS[1:])
    # files are not read in the order in which they were written, so the order is written with the rows
    tx.write_csv(intel.withColumn("seq", F.monotonically_increasing_id()), path)
    text = tx.read_csv_strings(spark, path).withColumn("seq", F.col("seq").cast("long"))
    return load_intelligence(text)


