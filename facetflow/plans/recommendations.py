"""Which products a registered user is likely to buy next.

Views, cart additions and purchases show a preference of growing strength.
An implicit-feedback matrix factorization (Spark ML, trained distributedly)
learns tastes from them and ranks all products for each user.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from facetflow.functions import parse
from facetflow.functions.text import utrim
from facetflow.operators.nested import explode_cart, filter_checkouts
from facetflow.operators.relational import numbered
from facetflow.session import cut_lineage

#: How much one event of each kind says about a user's interest in a product.
STRENGTH = {"product_view": 1.0, "cart_add": 3.0, "checkout_success": 6.0}
GUESTS = (-1, 0)


def interests(events: DataFrame) -> DataFrame:
    """(user_key, product_key, strength, bought) of registered users; strength grows slowly with repetition."""
    user = parse.user_number("user_id_db").alias("user_key")
    kind = F.lower(utrim("collection"))
    browsed = events.where(kind.isin("product_view", "cart_add")).select(
        user, parse.integer_of(utrim("product_id")).alias("product_key"), F.when(kind == "cart_add", STRENGTH["cart_add"]).otherwise(STRENGTH["product_view"]).alias("strength"), F.lit(False).alias("bought")
    )
    bought = explode_cart(filter_checkouts(events), "user_id_db").select(
        user, F.col("line.product_id").alias("product_key"), F.lit(STRENGTH["checkout_success"]).alias("strength"), F.lit(True).alias("bought")
    )
    usable = (F.col("product_key") >= 0) & (F.col("user_key") >= 0) & ~F.col("user_key").isin(*GUESTS)
    return browsed.unionByName(bought).where(usable).groupBy("user_key", "product_key").agg(
        F.log1p(F.sum("strength")).alias("strength"), F.bool_or("bought").alias("bought")
    )


def product_recommendations(events: DataFrame, top: int = 10, rank: int = 16) -> DataFrame:
    """The ``top`` products each registered user has not bought yet, best first.

    Returns user_key, product_key, score and position.  Only a user who bought
    nearly all products gets fewer.
    """
    known = cut_lineage(interests(events))
    result = "user_key long, product_key long, score double, position int"
    if known.isEmpty():
        return events.sparkSession.createDataFrame([], result)
    # The factorization identifies users and products by 32-bit integers.
    user_numbers, product_numbers = (cut_lineage(numbered(known, f"{kind}_key", f"{kind}_number")) for kind in ("user", "product"))
    model = ALS(
        userCol="user_number", itemCol="product_number", ratingCol="strength", implicitPrefs=True, rank=rank, maxIter=8, regParam=0.1, alpha=10.0, seed=7
    ).fit(known.join(user_numbers, "user_key").join(product_numbers, "product_key").select("user_number", "product_number", "strength"))
    # Enough candidates for each user that ``top`` are left without those bought; powers of two keep the rankings few.
    needed = F.count_if("bought") + top
    candidates = F.when(needed <= 4 * top, 4 * top).otherwise(F.pow(F.lit(2), F.ceil(F.log2(needed)))).cast("int")
    users = cut_lineage(known.groupBy("user_key").agg(candidates.alias("candidates")).join(user_numbers, "user_key").select("user_number", "candidates"))
    sizes = [r["candidates"] for r in users.select("candidates").distinct().collect()]
    rankings = [model.recommendForUserSubset(users.where(F.col("candidates") == size), size) for size in sizes]
    ranked = reduce(DataFrame.unionByName, rankings).select("user_number", F.inline("recommendations"))
    named = ranked.join(user_numbers, "user_number").join(product_numbers, "product_number").select("user_key", "product_key", F.col("rating").cast("double").alias("score"))
    fresh = named.join(known.where("bought").select("user_key", "product_key"), ["user_key", "product_key"], "left_anti")
    best_first = Window.partitionBy("user_key").orderBy(F.desc("score"), "product_key")
    return fresh.withColumn("position", F.row_number().over(best_first)).where(F.col("position") <= top)
