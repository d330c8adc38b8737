"""Products to recommend to each buyer, from what others bought together with what the buyer has."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.affinity import product_names

#: Basket rows and catalogue products that one task scores together, about, and basket rows that it scores at once.
BASKET_ROWS, PRODUCTS, AT_ONCE = 200_000, 256, 20_000


def customer_recommendations(bought: DataFrame, pairs: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best catalogue products outside each buyer's basket.

    ``bought`` holds (customer_id, product_id) rows and ``pairs`` the co-purchase counts.  A product's score is the
    sum of its counts with every product of the basket; ties go to the smaller id.

    Buyers and catalogue are both dealt into parts of bounded size.  Where a part of each meets, the counts are a small
    matrix, and a buyer's scores are the sum of the rows of their products; only the best ``n`` leave the task.
    ``bought`` is read twice.
    """
    names = product_names(products)
    baskets = bought.where("product_id IS NOT NULL").select("customer_id", F.col("product_id").alias("owned")).distinct()
    blocks = max(1, -(-bought.count() // BASKET_ROWS))
    parts = max(1, -(-names.count() // PRODUCTS))
    steps = pairs.select(F.explode(F.array(
        F.struct(F.col("product_a").alias("owned"), F.col("product_b").alias("product_id"), "customers"),
        F.struct(F.col("product_b").alias("owned"), F.col("product_a").alias("product_id"), "customers"))).alias("s")).select("s.*")
    steps = steps.join(names.select("product_id"), "product_id", "left_semi")
    own = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    buyers = baskets.withColumn("block", own("customer_id", blocks)).withColumn("part", every(parts))
    counts = steps.withColumn("part", own("product_id", parts)).withColumn("block", every(blocks))

    def best_of_part(basket: pd.DataFrame, step: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"customer_id": [], "product_id": [], "score": []})]
        if len(basket) and len(step):
            owned, owned_ids = pd.factorize(basket["owned"])
            offered = np.array(sorted(set(step["product_id"])), dtype=object)
            step = step[step["owned"].isin(owned_ids)]
            matrix = np.zeros((len(owned_ids), len(offered)), dtype=np.int64)
            place = pd.Index(offered).get_indexer(owned_ids)
            matrix[pd.Index(owned_ids).get_indexer(step["owned"]), pd.Index(offered).get_indexer(step["product_id"])] = step["customers"]
            matrix[np.flatnonzero(place >= 0), place[place >= 0]] = -(1 << 62)  # what the buyer already has
            buyer, buyer_ids = pd.factorize(basket["customer_id"], use_na_sentinel=False)
            order = np.argsort(buyer, kind="stable")
            starts = np.searchsorted(buyer[order], np.arange(len(buyer_ids) + 1))
            first = 0
            while first < len(buyer_ids):
                last = max(first + 1, int(np.searchsorted(starts, starts[first] + AT_ONCE, side="right")) - 1)
                rows = matrix[owned[order[starts[first]:starts[last]]]]
                scores = np.add.reduceat(rows, starts[first:last] - starts[first], axis=0)
                best = np.argsort(-scores, axis=1, kind="stable")[:, :n]
                score = np.take_along_axis(scores, best, axis=1)
                who, rank = np.nonzero(score > 0)
                found.append(pd.DataFrame({"customer_id": buyer_ids[first + who], "product_id": offered[best[who, rank]],
                                           "score": score[who, rank]}))
                first = last
        return pd.concat(found[1:] or found)

    key = ["block", "part"]
    scores = buyers.groupBy(*key).cogroup(counts.groupBy(*key)).applyInPandas(
        best_of_part, "customer_id string, product_id string, score long")
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), F.asc("product_id"))
    ranked = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return ranked.join(names, "product_id").select(
        "customer_id", "product_id", F.coalesce("name", "product_id").alias("product_name"), "score", F.col("rank").cast("int"))
