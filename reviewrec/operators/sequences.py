"""Orders in which many users come to products."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_reviews(reviews: DataFrame) -> DataFrame:
    """(user_id, parent_asin, at): when each user first reviewed each of their products."""
    return reviews.groupBy("user_id", "parent_asin").agg(F.min("reviewed_at").alias("at"))


def review_sequences(reviews: DataFrame, least_users: int = 5, least_share: float = 0.001) -> DataFrame:
    """(products, users, follow_share): every order of two or more products that enough users came to them in.

    A user supports an order when each product was first reviewed strictly later than the one before; others may
    lie between. Kept are those supported by ``least_users`` users and by ``least_share`` of all users. ``follow_share``
    is the share of the users who got as far as the last product but one and went on to the last.

    Products that too few users reviewed can be in no such order and are dropped before users' histories are built,
    so these hold popular products only. Prefix-projected pattern mining then grows the frequent orders.
    """
    reached = first_reviews(reviews)
    users = reviews.select("user_id").distinct().count()
    # A share such as 0.1 % of 7,000 users is 7, not the next whole number above a rounding error.
    least = max(least_users, math.ceil(round(least_share * users, 6)))
    popular = reached.groupBy("parent_asin").count().where(F.col("count") >= least).select("parent_asin")
    times = reached.join(popular, "parent_asin").groupBy("user_id", "at").agg(F.sort_array(F.collect_list("parent_asin")).alias("products"))
    histories = times.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("at", "products"))).alias("h")).select(
        F.col("h.products").alias("sequence")).persist()
    count = histories.count()
    if not count:
        return reviews.sparkSession.createDataFrame([], "products array<string>, users long, follow_share double")
    # The miner takes a share of the histories; half a user less keeps rounding from moving the limit.
    miner = PrefixSpan(minSupport=(least - 0.5) / count, maxPatternLength=2**31 - 1, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(histories).checkpoint()
    histories.unpersist()
    # Products first reviewed at the same moment have no order.
    orders = found.where(F.forall("sequence", lambda s: F.size(s) == 1)).select(F.flatten("sequence").alias("products"), F.col("freq").alias("users"))
    shorter = orders.select(F.col("products").alias("start"), F.col("users").alias("started"))
    longer = orders.where(F.size("products") > 1).withColumn("start", F.slice("products", 1, F.size("products") - 1))
    return longer.join(shorter, "start").select("products", "users", (F.col("users") / F.col("started")).alias("follow_share"))
