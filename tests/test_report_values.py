"""Reports over a few made-up reviews, against values worked out by hand."""

import math

import pytest

from reviewrec.operators import als, index, sentiment, stats
from reviewrec.sources.tables import balanced


@pytest.fixture(scope="module")
def rows(spark):
    # Review 1 was sent again with another rating; both rows are kept by the staging rules.
    return spark.createDataFrame(
        [(1, "ann", "p1", 5.0, "a", 0.9), (1, "ann", "p1", 2.0, "a", 0.9), (2, "ann", "p2", 4.0, "b", 0.7), (3, "bob", "p1", 1.0, "c", 0.2),
         (4, "bob", "p1", 3.0, "d", 0.5), (5, "cy", "p3", 0.0, "e", 0.1), (6, "ann", "p3", 5.0, "f", 0.8), (7, "bob", "p2", 4.0, "g", 0.6)],
        "review_id long, user_id string, parent_asin string, rating double, text string, sentiment_score double",
    ).selectExpr("*", "0.7 * rating + 1.5 * sentiment_score as enhanced_rating")


def values(df):
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]


def test_labels(rows):
    labelled = sentiment.label_sentiment(rows)
    assert [r.sentiment_label for r in labelled.orderBy("review_id", "rating").collect()] == [0, 1, 1, 0, 0, 0, 1, 1]
    assert set(values(stats.sentiment_distribution(labelled))) == {("Positive", 4, 50.0), ("Negative", 4, 50.0)}


def test_pairs_keep_every_row(rows):
    assert sorted(values(stats.rating_sentiment_pairs(rows)))[:2] == [(1, 2.0, 0.9), (1, 5.0, 0.9)]
    assert sorted(values(stats.rating_enhancement_pairs(rows)))[:2] == [(1, 2.0, 2.75, 0.75), (1, 5.0, 4.85, -0.15)]
    assert stats.rating_sentiment_pairs(rows).count() == 8


def test_users_and_products(rows):
    assert values(stats.top_users(rows, 2)) == [(1, "ann", 4), (2, "bob", 3)]
    assert values(stats.top_products(rows, 3)) == [(1, "p1", 4), (2, "p2", 2), (3, "p3", 2)]
    active = stats.active_users(rows)
    assert set(values(active)) == {("ann", 4), ("bob", 3)}
    assert values(stats.sample_users(active, 1)) == [(1, "ann", 4)]


def test_history_and_preview_show_the_lower_rating_of_a_re_sent_review_first(rows):
    users = rows.where("user_id = 'ann'").select("user_id").distinct()
    assert sorted(values(stats.user_history(rows, users))) == [
        ("ann", 1, "p1", 2.0, 2.75, 0.9), ("ann", 2, "p1", 5.0, 4.85, 0.9), ("ann", 3, "p2", 4.0, 3.85, 0.7)]
    assert values(stats.preview_ratings(rows, 3)) == [(1, 1, 2.0, 0.9, 2.75), (2, 1, 5.0, 0.9, 4.85), (3, 2, 4.0, 0.7, 3.85)]


def test_matrix(rows):
    users, items = index.build_id_index(rows)
    triples = index.rating_triples(index.apply_index(rows, users, items))
    assert sorted(values(triples))[:3] == [(0, 0, 2.75), (0, 0, 4.85), (0, 1, 3.85)]
    assert values(index.matrix_stats(rows)) == [(3, 3, 9, 6, round(6 / 9, 6), round(3 / 9, 6))]
    assert values(index.matrix_stats(rows.limit(0))) == [(0, 0, 0, 0, None, None)]


def test_rmse(spark):
    scored = spark.createDataFrame([(4.0, 3.0), (1.0, 3.0)], "rating double, prediction double")
    assert values(als.rmse_frame(scored)) == [(round(math.sqrt(2.5), 6), 2)]
    assert values(als.rmse_frame(scored.limit(0))) == [(None, 0)]


def test_more_rows_are_written_by_more_tasks(spark, tmp_path):
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        files = []
        for n in (2_000, 200_000):
            table = spark.range(n).selectExpr("id % 10 as review_id", "sha2(cast(id as string), 256) as text")
            balanced(table, "review_id").write.parquet(str(tmp_path / str(n)))
            files.append(len(list((tmp_path / str(n)).glob("*.parquet"))))
        assert files[1] > 10 * files[0]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
