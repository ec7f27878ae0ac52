"""Histograms, bands, ratios and trends on hand-made rows."""

import pytest
from pyspark.sql import functions as F

from reviewrec.operators import stats
from reviewrec.operators.sentiment import area_under_roc


def test_histogram_edges_and_last_bin(spark):
    values = [0.0, 0.1, 0.2, 0.3, 0.7, 0.9, 1.0, 1.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = stats.equal_width_histogram(df, F.col("x"), 10).collect()
    assert sum(r["count"] for r in rows) == len(values)
    for r in rows:
        inside = [v for v in values if r.lower <= v < r.upper or (r.bin == 9 and v == 1.0)]
        assert r["count"] == len(inside)


def test_histogram_of_nothing(spark):
    df = spark.createDataFrame([], "x double")
    assert stats.equal_width_histogram(df, F.col("x"), 5).count() == 0


def test_trend_is_null_for_one_rating(spark):
    df = spark.createDataFrame([(4.0, 0.1), (4.0, 0.9)], "rating double, sentiment_score double")
    row = stats.rating_sentiment_trend(df).first()
    assert row.n == 2 and row.slope is None and row.intercept is None


@pytest.fixture(scope="module")
def many_reviews(spark):
    """40,000 rows: one product holds a third of them, another 2 percent, 3,000 share the rest."""
    n = F.col("id")
    product = F.when(n % 3 == 0, "bestseller").when(n % 50 == 1, "second").otherwise(F.concat(F.lit("p"), n % 3_000))
    return spark.range(40_000).select(
        F.concat(F.lit("u"), n % 17_000).alias("user_id"), product.alias("parent_asin"), (n % 5 + 1).cast("double").alias("rating"),
        F.repeat(F.lit("x"), (n * n % 997).cast("int")).alias("text")).repartition(6)


def test_approximate_sizes_are_within_five_percent(many_reviews):
    row = stats.approx_dataset_stats(many_reviews).first()
    users, products = many_reviews.agg(F.count_distinct("user_id"), F.count_distinct("parent_asin")).first()
    assert row.total_reviews == 40_000 and row.avg_rating == pytest.approx(3.0)
    assert row.approx_users == pytest.approx(users, rel=0.05) and row.approx_products == pytest.approx(products, rel=0.05)


def test_approximate_quantiles_are_within_one_percent_of_rank(many_reviews):
    lengths = sorted(r[0] for r in many_reviews.select(F.length("text")).collect())
    rows = stats.approx_text_length_quantiles(many_reviews).collect()
    assert [r.p for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        below, up_to = (sum(n < r.length for n in lengths), sum(n <= r.length for n in lengths))
        assert below <= (r.p + 0.01) * len(lengths) and up_to >= (r.p - 0.01) * len(lengths)


def test_approximate_top_products_hold_every_heavy_one(many_reviews):
    rows = stats.approx_top_products(many_reviews).collect()
    exact = {r.parent_asin: r["count"] for r in many_reviews.groupBy("parent_asin").count().collect()}
    assert [r.parent_asin for r in rows[:2]] == ["bestseller", "second"] and [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(abs(r.approx_count - exact[r.parent_asin]) <= 400 for r in rows)


def test_area_under_roc_counts_ties_half(spark):
    scores = [(0.9, 1.0), (0.5, 1.0), (0.5, 0.0), (0.5, 0.0), (0.5, 1.0), (0.1, 0.0), (0.1, 1.0)]
    good, bad = [s for s, y in scores if y], [s for s, y in scores if not y]
    expected = sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))
    table = spark.createDataFrame(scores, "sentiment_score double, sentiment_label double")
    assert area_under_roc(table) == pytest.approx(expected)
