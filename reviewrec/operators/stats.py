"""Report statistics over the staged reviews and the served recommendations.

Every statistic is one aggregation that Spark runs as a partial (map-side)
plus a final aggregate. Top-k reports order totally (count, then key in
binary order), so their rows are fully determined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewrec.functions.text import text_length
from reviewrec.operators.ranking import top_n_per_group


def dataset_stats(staged: DataFrame) -> DataFrame:
    """Rows, exact distinct users and products, mean rating."""
    return staged.agg(
        F.count("*").alias("total_reviews"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("parent_asin").alias("unique_products"),
        F.avg("rating").alias("avg_rating"),
    )


def approx_dataset_stats(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As dataset_stats, with HyperLogLog++ distinct counts (relative error ``rsd``)."""
    return staged.agg(
        F.count("*").alias("total_reviews"),
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
        F.approx_count_distinct("parent_asin", rsd).alias("approx_products"),
        F.avg("rating").alias("avg_rating"),
    )


def rating_distribution(staged: DataFrame) -> DataFrame:
    """Rows per distinct rating, ascending."""
    return staged.groupBy("rating").agg(F.count("*").alias("count")).orderBy("rating")


def sentiment_stats(labelled: DataFrame) -> DataFrame:
    """Positive and negative label counts, total, and the positive ratio (0 when empty)."""
    sums = labelled.agg(
        F.count_if(F.col("sentiment_label") == 1.0).alias("positive_reviews"),
        F.count_if(F.col("sentiment_label") == 0.0).alias("negative_reviews"),
        F.count("*").alias("total_reviews"),
    )
    ratio = F.coalesce(F.try_divide(F.col("positive_reviews"), F.col("total_reviews")), F.lit(0.0))
    return sums.select("positive_reviews", "negative_reviews", "total_reviews", ratio.cast("double").alias("positive_ratio"))


def sentiment_distribution(labelled: DataFrame) -> DataFrame:
    """Count and percentage of rows per label, named Positive and Negative."""
    counts = labelled.groupBy("sentiment_label").agg(F.count("*").alias("count"))
    total = F.sum("count").over(Window.partitionBy())  # over the labels present: two rows at most
    name = F.when(F.col("sentiment_label") == 1.0, F.lit("Positive")).otherwise(F.lit("Negative"))
    return counts.select(name.alias("label"), "count", (F.lit(100.0) * F.col("count") / total).alias("percentage"))


def equal_width_histogram(df: DataFrame, value: Column, bins: int) -> DataFrame:
    """(bin, lower, upper, count) over the observed range of ``value``.

    Edge e(i) = lo + i*(hi - lo)/bins; bin i holds e(i) <= x < e(i+1) and the
    last bin also holds hi. A constant input is widened by 0.5 each way.
    Empty bins are kept; an empty input gives no rows. The range is one
    aggregate; each value then finds its bin by arithmetic, corrected by one
    step where rounding put it across an edge.
    """
    spark = df.sparkSession
    x = df.select(value.cast("double").alias("x"))
    lo, hi, n = x.agg(F.min("x"), F.max("x"), F.count("x")).first()
    if not n:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    span = hi - lo

    def edge(i: Column) -> Column:
        return F.lit(lo) + (i.cast("double") * F.lit(span)) / F.lit(float(bins))

    guess = F.least(F.greatest(F.floor((F.col("x") - F.lit(lo)) / F.lit(span) * F.lit(bins)), F.lit(0)), F.lit(bins - 1))
    placed = x.withColumn("_g", guess.cast("int")).withColumn(
        "bin",
        F.when(F.col("x") < edge(F.col("_g")), F.col("_g") - 1)
        .when((F.col("_g") < bins - 1) & (F.col("x") >= edge(F.col("_g") + 1)), F.col("_g") + 1)
        .otherwise(F.col("_g")),
    )
    counts = placed.groupBy("bin").agg(F.count("*").alias("count"))
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    frame = frame.select("bin", edge(F.col("bin")).alias("lower"), edge(F.col("bin") + 1).alias("upper"))
    return frame.join(F.broadcast(counts), "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    ).orderBy("bin")


def text_length_histogram(staged: DataFrame, bins: int = 30) -> DataFrame:
    """Histogram of body length in code points (null counts 0)."""
    return equal_width_histogram(staged, text_length(F.col("text")), bins)


def approx_text_length_quantiles(staged: DataFrame, probabilities=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of body length, rank error at most N/accuracy."""
    lengths = staged.select(text_length(F.col("text")).alias("len"))
    q = lengths.agg(F.percentile_approx("len", list(probabilities), accuracy).alias("q"))
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    return q.where(F.col("q").isNotNull()).select(F.explode(F.arrays_zip(ps.alias("p"), F.col("q").alias("length"))).alias("e")).select(
        F.col("e.p").alias("p"), F.col("e.length").cast("int").alias("length")
    )


def sentiment_score_histogram(scored: DataFrame, bins: int = 30) -> DataFrame:
    """Histogram of sentiment scores over their observed range."""
    return equal_width_histogram(scored, F.col("sentiment_score"), bins)


def rating_sentiment_pairs(scored: DataFrame) -> DataFrame:
    """Per-row (rating, sentiment score) points, every row kept."""
    return scored.select("review_id", "rating", "sentiment_score")


def rating_enhancement_pairs(blended: DataFrame) -> DataFrame:
    """Per-row (rating, enhanced rating) points and their distance from y = x."""
    return blended.select(
        "review_id", "rating", "enhanced_rating", (F.col("enhanced_rating") - F.col("rating")).alias("difference")
    )


def rating_sentiment_trend(scored: DataFrame) -> DataFrame:
    """Row count and least-squares slope and intercept of score on rating."""
    return scored.agg(
        F.count("*").alias("n"),
        F.regr_slope("sentiment_score", "rating").alias("slope"),
        F.regr_intercept("sentiment_score", "rating").alias("intercept"),
    )


def _top_by_count(staged: DataFrame, key: str, k: int, count_name: str) -> DataFrame:
    counts = staged.groupBy(key).agg(F.count("*").alias(count_name))
    order = [F.col(count_name).desc(), F.col(key).asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), key, count_name)


def top_users(staged: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the most rows: rank, user_id, review_count."""
    return _top_by_count(staged, "user_id", k, "review_count")


def top_products(staged: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most rows: rank, parent_asin, review_count."""
    return _top_by_count(staged, "parent_asin", k, "review_count")


def approx_top_products(staged: DataFrame, k: int = 20, support: float = 0.01) -> DataFrame:
    """Heavy products found by a frequent-items sketch, then counted.

    ``freqItems`` keeps 1/support counters per partition and merges them, so
    every product above ``support`` of the rows is a candidate; the bounded
    candidate set is then counted in one filtered pass.
    """
    sketch = staged.stat.freqItems(["parent_asin"], support)
    candidates = sketch.select(F.explode(F.col("parent_asin_freqItems")).alias("parent_asin"))
    counted = staged.select("parent_asin").join(F.broadcast(candidates), "parent_asin", "left_semi")
    counts = counted.groupBy("parent_asin").agg(F.count("*").alias("approx_count"))
    order = [F.col("approx_count").desc(), F.col("parent_asin").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "parent_asin", "approx_count")


def active_users(staged: DataFrame, min_reviews: int = 3) -> DataFrame:
    """Users with at least ``min_reviews`` rows, with their row count."""
    counts = staged.groupBy("user_id").agg(F.count("*").alias("review_count"))
    return counts.where(F.col("review_count") >= min_reviews)


def sample_users(active: DataFrame, n: int = 3) -> DataFrame:
    """The n smallest user ids in binary order, ranked 1..n."""
    top = active.orderBy("user_id").limit(n)
    return top.select(F.row_number().over(Window.orderBy("user_id")).alias("rank"), "user_id", "review_count")


def user_history(rows: DataFrame, users: DataFrame, k: int = 3) -> DataFrame:
    """Each user's first k rows by (review_id, parent_asin): rank 1..k.

    Versions of a re-sent review follow rating and score, so the order is fixed.

    A sampled user may be a very active account, so the ranking is salted.
    """
    own = rows.join(users.select("user_id"), "user_id", "left_semi")
    ranked = top_n_per_group(own, ["user_id"], [F.col(c) for c in ("review_id", "parent_asin", "rating", "sentiment_score")], k)
    return ranked.select(
        "user_id", F.col("rank").cast("int"), "parent_asin", "rating", "enhanced_rating", "sentiment_score"
    )


def preview_ratings(rows: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows by (review_id, parent_asin) with their blend."""
    order = [F.col(c) for c in ("review_id", "parent_asin", "rating", "sentiment_score")]
    top = rows.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "review_id", "rating", "sentiment_score", "enhanced_rating"
    )
