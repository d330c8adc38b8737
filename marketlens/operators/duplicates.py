"""Customer records of one person, found by shared contact details."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import strip_blanks
from marketlens.operators.components import connected_components


def duplicate_customers(shoppers: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(customer_id, person_id, group_size): records that share an email or phone, directly or through others.

    An email counts without outer blanks and in lower case, a phone by its last ten digits.  Every record is linked to
    the smallest one with the same detail, so a detail shared by many records gives one link each and no pairs.
    """
    digits = F.regexp_replace("phone", "[^0-9]", "")
    details = F.array(
        F.concat(F.lit("email "), F.lower(F.nullif(F.btrim("email", F.lit(" \t\r\n")), F.lit("")))),
        F.when(F.length(digits) >= 10, F.concat(F.lit("phone "), F.right(digits, F.lit(10)))))
    known = store(shoppers.select(strip_blanks("customer_id").alias("customer_id"), F.explode(details).alias("detail")).distinct())
    reachable = known.where(F.col("detail").isNotNull())
    first = store(reachable.groupBy("detail").agg(F.min("customer_id").alias("first")))
    people = connected_components(reachable.join(first, "detail").select("customer_id", "first"), store)
    found = store(known.select("customer_id").distinct().join(people, F.col("customer_id") == F.col("node"), "left")
                  .select("customer_id", F.coalesce("component", "customer_id").alias("person_id")))
    sizes = found.groupBy("person_id").agg(F.count(F.lit(1)).alias("group_size"))
    return found.join(sizes, "person_id").select("customer_id", "person_id", "group_size")
