"""Physical plans stay JVM-side, avoid cartesian products, prune scans and rank slice by slice."""

import contextlib
import io
import os
import re

from marketlens.operators import audience as aud
from marketlens.operators import goals as gl
from marketlens.plans import affinity, customers, measurement
from marketlens.operators.features import customer_order_stats
from marketlens.operators.orders import valid_order_lines
from marketlens.plans.campaigns import CampaignModel
from marketlens.sources.tables import Tables


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_scoring_plan_is_jvm_only_and_prunes_the_order_scan(spark, data_root):
    df = customers.CustomerModel(spark, os.path.join(data_root, "sf0.001")).scored()
    text = plan_text(df)
    assert "CartesianProduct" not in text and "EvalPython" not in text
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    cols = ("order_id", "customer_id", "order_date", "quantity", "final_price")
    lines = plan_text(customer_order_stats(valid_order_lines(t.order_lines, cols)))
    assert "ReadSchema: struct<order_id:string,customer_id:string,order_date:string,quantity:int,final_price:decimal(18,2)>" in lines


def test_audience_ranking_gathers_no_pool_in_one_task(spark, data_root):
    m = CampaignModel(spark, os.path.join(data_root, "sf0.001"))
    sel = aud.audience_selection(gl.goal_resolution(m.tables.goal_requests), m.scope(), m.intelligence(), m.caps())
    text = plan_text(sel)
    numbered = re.findall(r"row_number\(\) windowspecdefinition\((.*?) (?:ASC|DESC)", text)
    assert numbered and all("_slice#" in keys for keys in numbered)
    # slices past the pool's bound go before rows are numbered
    assert re.search(r"Condition : .* < bound#", text)
    assert "CartesianProduct" not in text and "EvalPython" not in text


def test_goals_of_one_run_type_are_tagged_before_they_are_filtered(spark, data_root):
    m = CampaignModel(spark, os.path.join(data_root, "sf0.001"), run_type="UPSELL")
    assert "goal_requests.parquet" not in plan_text(m.resolved())
    everything = CampaignModel(spark, os.path.join(data_root, "sf0.001")).resolved()
    assert sorted(m.resolved().collect()) == sorted(r for r in everything.collect() if r.run_type == "UPSELL")


def test_funnel_and_affinity_plans(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    text = plan_text(measurement.campaign_funnel(spark, base))
    assert "CartesianProduct" not in text and "EvalPython" not in text
    pairs = plan_text(affinity.copurchase_pairs(spark, base))
    assert "MapInPandas" in pairs and "CartesianProduct" not in pairs
    assert "SortMergeJoin" not in pairs
