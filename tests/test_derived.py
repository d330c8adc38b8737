"""Customer jobs compute only what they return."""

import os
import re

import pytest
from pyspark.sql import functions as F

from marketlens.operators.derived import Derived, derive, needed
from marketlens.operators.features import (FEATURE_COLUMNS, customer_feature_frame, customer_order_stats, line_columns,
                                           stored_columns)
from marketlens.operators.health import health_columns
from marketlens.operators.orders import valid_order_lines
from marketlens.operators.personalise import story_columns
from marketlens.operators.scoring import decision_columns
from marketlens.plans.customers import CustomerModel
from marketlens.sources.tables import Tables
from tests.compare import spark_rows
from tests.test_plans import plan_text


def plan_of(spark, base, *wanted):
    """The plan of a customer job without the table that it stores on the way."""
    t = Tables(spark, base)
    features = needed({**decision_columns(), **health_columns(), **story_columns()}, wanted)
    lines = valid_order_lines(t.order_lines, line_columns(features))
    return plan_text(customer_feature_frame(t.shoppers, lines, t.showcase_cohort, t.products, wanted=features))


def test_a_segment_reads_and_sums_no_price_discount_channel_payment_or_product(spark, data_root):
    text = plan_of(spark, os.path.join(data_root, "sf0.001"), "segment")
    read = {column.split(":")[0] for schema in re.findall(r"ReadSchema: struct<(.*)>", text) for column in schema.split(",")}
    assert read == {"order_id", "customer_id", "order_date", "quantity", "persona", "join_date"}
    assert not re.search("price|discount|channel|payment|product|engagement|SortAggregate", text)
    pace = plan_of(spark, os.path.join(data_root, "sf0.001"), "orders_per_month")
    assert "persona" not in pace and "price" not in pace and "SortAggregate" not in pace


def test_the_payment_method_is_counted_before_lines_are_sorted(spark, data_root):
    lines = valid_order_lines(Tables(spark, os.path.join(data_root, "sf0.001")).order_lines, line_columns(["preferred_payment_method"]))
    text = plan_text(customer_order_stats(lines))
    tree = text[:text.index("\n\n")]
    # from the scan upwards, lines are only hashed until they are counted by customer and method
    assert "Sort" not in tree[tree.index("HashAggregate"):] and "mode(" not in text


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_columns_computed_alone_equal_those_of_the_whole_table(spark, data_root, folder):
    model = CustomerModel(spark, os.path.join(data_root, folder))
    graph = {**decision_columns(), **health_columns(), **story_columns()}
    whole = derive(model.frame(), graph).cache()
    for group in (["segment", "recommended_offer"], ["recommended_channel", "_story"], ["favorite_category"],
                  ["preferred_payment_method", "discount_usage_rate"], ["h_spend", "lifecycle_stage"]):
        assert spark_rows(model.columns(*group)) == spark_rows(whole.select("customer_id", *group)), group
    whole.unpersist()


def test_columns_come_after_those_they_read(spark):
    one = spark.createDataFrame([(1, 2)], "a int, b int")
    graph = {"d": Derived(("c", "a"), lambda: F.col("c") + F.col("a")), "c": Derived(("a",), lambda: F.col("a") * 10), "a": Derived(("a",), lambda: F.col("a") + 1),
             "e": Derived(("missing",), lambda: F.col("missing"))}
    assert derive(one, graph, ["d"]).first().asDict() == {"a": 2, "b": 2, "c": 20, "d": 22}
    with pytest.raises(ValueError, match="read each other: x, y"):
        derive(one, {"x": Derived(("y",), lambda: F.lit(1)), "y": Derived(("x",), lambda: F.lit(1))})


def test_every_feature_has_its_columns(spark):
    assert set(FEATURE_COLUMNS) - {"customer_id"} <= stored_columns()
