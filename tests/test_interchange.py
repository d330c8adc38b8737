"""Text and JSON round trips, the append-only ledger store and by-name text loads."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlens.plans import interchange, measurement
from marketlens.plans.customers import CustomerModel
from marketlens.sources.ledger import append_receipts, read_ledger
from marketlens.sources.tables import MissingColumnsError, Tables
from tests.compare import spark_rows


def same_multiset(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_manifest_csv_roundtrip_returns_the_same_rows(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    back = interchange.manifest_csv_roundtrip(spark, base)
    assert same_multiset(back, Tables(spark, base).sent_messages)


def test_ledger_store_appends_only_new_receipts(spark, data_root):
    base = os.path.join(data_root, "odd")
    path = os.path.join(tempfile.mkdtemp(prefix="ledger-"), "ledger")
    assert read_ledger(spark, path).count() == 0
    ledger = measurement.ledger_of(spark, base)
    first = ledger.where(F.col("event") == "DISPATCHED")
    assert append_receipts(spark, path, first) == first.count()
    assert append_receipts(spark, path, ledger) == ledger.count() - first.count()
    assert append_receipts(spark, path, ledger) == 0
    assert same_multiset(read_ledger(spark, path), ledger)
    assert same_multiset(interchange.receipt_ledger_roundtrip(spark, base), ledger)


def test_json_roundtrips_keep_nested_order_and_types(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    back = interchange.affinity_json_roundtrip(spark, base)
    assert dict(back.dtypes)["neighbours"].startswith("array<struct<rank:int")
    ranks = [[n.rank for n in r.neighbours] for r in back.collect()]
    assert all(r == sorted(r) for r in ranks)
    plans = interchange.plan_json_roundtrip(spark, base)
    assert dict(plans.dtypes)["audience_size"] == "bigint" and plans.count() > 0


def test_contract_load_fails_naming_missing_columns(spark):
    raw = spark.createDataFrame([("1", "c")], "order_id string, customer_id string")
    with pytest.raises(MissingColumnsError, match="order_date"):
        interchange.load_order_lines_text(raw)


def test_intelligence_reload_keeps_first_row_per_customer(spark):
    rows = [("C1 ", "Seg", " high", "low", "medium", "EMAIL", "Offer", 2),
            ("C1", "Other", "LOW", "LOW", "LOW", "SMS", "Offer", 5),
            ("C2", "Seg", "Medium", "high", "low", "SMS", "Offer", 1)]
    df = spark.createDataFrame(rows, "customer_id string, segment string, churn_risk string, clv_tier string, "
                                     "campaign_priority string, recommended_channel string, recommended_offer string, seq long")
    got = {r.customer_id: (r.segment, r.churn_risk, r.clv_tier) for r in interchange.load_intelligence(df).collect()}
    assert got == {"C1": ("Seg", "HIGH", "LOW"), "C2": ("Seg", "MEDIUM", "HIGH")}
    with pytest.raises(ValueError):
        interchange.load_intelligence(df.limit(0))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_customer_export_is_replaced_and_equals_the_tables(spark, data_root, folder, tmp_path):
    base = os.path.join(data_root, folder)
    interchange.customer_tables_export(spark, base, str(tmp_path))
    got = interchange.customer_tables_export(spark, base, str(tmp_path))
    table = CustomerModel(spark, base).scored().select(*got.columns)
    assert spark_rows(got) == spark_rows(table)
    assert got.schema.simpleString() == table.schema.simpleString()
