"""How well scores still tell two labels apart, group by group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def utc_month(time: str):
    """First day of the UTC calendar month of a timestamp column, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int")), "month")


def area_under_roc_by(rows: DataFrame, group: str, score: str, positive: str) -> DataFrame:
    """(group, n, positives, avg_score, auc): the exact area under the ROC curve of ``score`` in [0, 1] in every group.

    ``positive`` is a boolean column. The area is the share of (positive, negative) pairs in which the positive
    has the higher score; equal scores count one half. It is null for a group with one label only.

    Equal scores are counted first. Negatives below a score are then summed up within steps of its log
    odds and over the steps before, so that a group with most of the rows is spread over many tasks.
    """
    odds = F.greatest(F.col(score), F.lit(1e-12)) / F.greatest(1 - F.col(score), F.lit(1e-12))
    is_positive = F.col(positive).cast("long")
    scores = rows.groupBy(F.col(group).alias("g"), F.col(score).alias("s"), F.floor(16 * F.log(odds)).alias("step")).agg(
        F.sum(is_positive).alias("pos"), F.sum(1 - is_positive).alias("neg"))
    lower = Window.partitionBy("g", "step").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("neg").over(lower), F.lit(0)) + F.col("neg") / 2
    steps = scores.withColumn("wins", F.col("pos") * below).groupBy("g", "step").agg(
        F.sum("wins").alias("wins"), F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.sum(F.col("s") * (F.col("pos") + F.col("neg"))).alias("total"))
    before = Window.partitionBy("g").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    wins = F.col("wins") + F.col("pos") * F.coalesce(F.sum("neg").over(before), F.lit(0))
    pos, neg = F.sum("pos"), F.sum("neg")
    return steps.withColumn("wins", wins).groupBy("g").agg(
        (pos + neg).alias("n"), pos.alias("positives"), (F.sum("total") / (pos + neg)).alias("avg_score"),
        F.when((pos > 0) & (neg > 0), F.try_divide(F.sum("wins"), pos.cast("double") * neg)).alias("auc"),
    ).withColumnRenamed("g", group)
