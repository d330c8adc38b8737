"""Column helpers: exact rounding, blank stripping, keys and instant parsing."""

import hashlib

from pyspark.sql import functions as F

from marketlens.functions import clean_upper, content_key, half_up_ratio, parse_instant, strip_blanks, unit_hash


def test_half_up_ratio_rounds_exact_halves_away_from_zero(spark):
    rows = [(3125, 1000, 2, 3.13), (2675, 1000, 2, 2.68), (625, 100, 1, 6.3), (-3125, 1000, 2, -3.13),
            (1, 3, 4, 0.3333), (2, 3, 3, 0.667), (5, 0, 2, None), (0, 7, 2, 0.0)]
    df = spark.createDataFrame(rows, "n long, d long, k int, expected double")
    got = [df.select(half_up_ratio("n", "d", k)).collect()[i][0] for i, (_, _, k, _) in enumerate(rows)]
    assert got == [r[3] for r in rows]


def test_strip_blanks_removes_tabs_and_clean_upper_nulls_blanks(spark):
    df = spark.createDataFrame([(" \tdelivered\t ",), ("   ",), (None,)], "s string")
    got = df.select(strip_blanks("s").alias("a"), clean_upper("s").alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [("delivered", "DELIVERED"), ("", None), (None, None)]


def test_content_key_matches_sha256_of_joined_fields(spark):
    df = spark.createDataFrame([("CAMP-1", "CUST9")], "c string, u string")
    got = df.select(content_key("COMM-", 20, "ns", F.lit("COMMUNICATION"), F.col("c"), F.col("u"))).first()[0]
    digest = hashlib.sha256("ns|COMMUNICATION|CAMP-1|CUST9".encode()).hexdigest()
    assert got == "COMM-" + digest[:20].upper()


def test_content_key_is_null_when_a_field_is_null(spark):
    df = spark.createDataFrame([(None,)], "c string")
    assert df.select(content_key("K-", 8, "ns", F.col("c"))).first()[0] is None


def test_unit_hash_is_first_eight_hex_digits_over_two_to_the_32(spark):
    df = spark.createDataFrame([("CUST1",)], "c string")
    got = df.select(unit_hash("salt", F.col("c"))).first()[0]
    digest = hashlib.sha256(b"salt|CUST1").hexdigest()
    assert got == int(digest[:8], 16) / 2 ** 32


def test_parse_instant_accepts_iso_shapes_and_rejects_others(spark):
    texts = ["2026-01-04T05:24:20Z", "2026-01-04 05:24:20", "2026-01-04T05:24:20+05:30",
             "2026-01-04T05:24:20.123Z", "not-a-time", "2026-01-04", ""]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(F.date_format(parse_instant("s"), "yyyy-MM-dd HH:mm:ss.SSS")).collect()]
    assert got == ["2026-01-04 05:24:20.000", "2026-01-04 05:24:20.000", "2026-01-03 23:54:20.000",
                   "2026-01-04 05:24:20.123", None, None, None]
