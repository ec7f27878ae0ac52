"""Fitted models on the sf0.01 tables: quality floors and model laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewrec.operators.als import predict_ratings, split_triples
from reviewrec.operators.sentiment import partitions_for
from reviewrec.plans import jobs
from reviewrec.plans.context import Run, run_for


@pytest.fixture(scope="module")
def run(spark, sf001):
    return run_for(spark, sf001)


def test_sentiment_beats_auc_floor_and_orders_stars(run):
    assert run.sentiment.auc > 0.85
    means = {r.rating: r.m for r in run.scored.groupBy("rating").agg(F.avg("sentiment_score").alias("m")).collect()}
    assert means[5.0] > means[1.0]


def test_scores_are_probabilities_equal_for_equal_text(run):
    bad = run.scored.where((F.col("sentiment_score") < 0) | (F.col("sentiment_score") > 1)).count()
    assert bad == 0
    spread = run.scored_texts.groupBy("cleaned_text").agg(F.countDistinct("sentiment_score").alias("k"))
    assert spread.where("k > 1").count() == 0


def test_als_beats_the_mean_and_factors_are_non_negative(run):
    fit = run.factors
    assert fit.rmse < fit.mean_rmse
    assert (fit.rank, fit.max_iter, fit.reg_param) == (5, 30, 0.2)
    for factors in (fit.model.userFactors, fit.model.itemFactors):
        assert factors.select(F.explode("features").alias("f")).where("f < 0").count() == 0


def test_predictions_are_factor_dot_products(run):
    model = run.factors.model
    _, test = split_triples(run.triples)
    scored = predict_ratings(model, test).limit(50).collect()
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    for r in scored:
        assert abs(float(users[r.user] @ items[r.item]) - r.prediction) < 1e-4


def test_served_lists_skip_seen_items_and_rank_contiguously(spark, sf001, run):
    recs = jobs.recommendations(spark, sf001)
    seen = run.staged.select(F.col("user_id"), F.col("parent_asin").alias("product_id")).distinct()
    assert recs.join(seen, ["user_id", "product_id"]).count() == 0
    per = recs.groupBy("request_id").agg(F.count("*").alias("n"), F.max("rank").alias("m"),
                                         F.countDistinct("product_id").alias("d"))
    assert per.where("n != m or n != d").count() == 0
    assert recs.where("predicted_rating < 1 or predicted_rating > 5").count() == 0


def test_grid_search_picks_one_point_that_beats_the_mean(spark, sf001):
    rows = jobs.als_grid_search(spark, sf001).collect()
    assert len(rows) == 8 and sum(r.is_best for r in rows) == 1
    best = next(r for r in rows if r.is_best)
    assert best.validation_rmse == min(r.validation_rmse for r in rows)
    assert best.test_rmse < run_for(spark, sf001).tuned_factors.mean_rmse
    assert all(r.test_rmse is None for r in rows if not r.is_best)


def test_model_round_trips_with_its_index(spark, run):
    import tempfile

    from reviewrec.operators.als import load_factor_model, save_factor_model

    users, items = run.index
    path = tempfile.mkdtemp(prefix="factors-") + "/m"
    save_factor_model(run.factors, users, items, path)
    model, u2, i2 = load_factor_model(spark, path)
    assert model.rank == run.factors.rank
    assert u2.count() == users.count() and i2.exceptAll(items).count() == 0


def test_block_scorer_equals_brute_force(spark, run):
    from reviewrec.operators.blockscore import top_unseen

    model = run.factors.model
    users, items = run.index
    seen = run.triples.select(F.col("user").alias("user_idx"), F.col("item").alias("item_idx")).distinct()
    wants = model.userFactors.select(F.col("id").alias("user_idx")).orderBy("user_idx").limit(40).withColumn("n", F.lit(7))
    got = {}
    for r in top_unseen(model.userFactors, model.itemFactors, wants, seen, user_block=16, item_block=16).collect():
        got.setdefault(r.user_idx, []).append((r.item_idx, r.raw_prediction))
    uf = {r.id: np.array(r.features, dtype=np.float32) for r in model.userFactors.collect()}
    itf = {r.id: np.array(r.features, dtype=np.float32) for r in model.itemFactors.collect()}
    seen_by = {}
    for r in seen.collect():
        seen_by.setdefault(r.user_idx, set()).add(r.item_idx)
    for row in wants.collect():
        u = row.user_idx
        scored = sorted(((-float(uf[u] @ v), i) for i, v in itf.items() if i not in seen_by.get(u, set())))[:7]
        # Up to n rows per item block come back; the best n of them are the answer.
        mine = sorted(got.get(u, []), key=lambda t: (-t[1], t[0]))[:7]
        assert len(mine) == len(scored)
        assert all(abs(-a[0] - b[1]) < 1e-5 for a, b in zip(scored, mine))
        assert [i for _, i in scored] == [i for i, _ in mine] or len({round(-a[0], 5) for a in scored}) < 7


def test_tf_idf_weights_follow_the_formula(spark, sf001, run):
    import math

    from reviewrec.operators import features as feat
    from reviewrec.operators.sentiment import sentiment_training_split

    rows = jobs.tf_idf(spark, sf001)
    train, _ = sentiment_training_split(run.sentiment_rows)
    m = train.count()

    tf = feat.bucket_counts(feat.term_frequencies(feat.remove_stop_words(feat.tokenize(train))), ["review_id"])
    doc_freq = {r.bucket: r.d for r in tf.groupBy("bucket").agg(F.count("*").alias("d")).collect()}
    for r in rows.select("bucket", "idf").distinct().collect():
        assert abs(r.idf - math.log((m + 1) / (doc_freq.get(r.bucket, 0) + 1))) < 1e-9
    assert rows.where(F.abs(F.col("weight") - F.col("count") * F.col("idf")) > 1e-12).count() == 0


def test_reported_fit_is_the_fitted_one(spark, sf001, run, tmp_path):
    fit, (users, items) = run.factors, run.index
    row = jobs.als_training(spark, sf001, str(tmp_path / "model")).first()
    about = jobs.model_info(spark, sf001).first()
    test = predict_ratings(fit.model, split_triples(run.triples)[1]).collect()
    rmse = (sum((r.prediction - r.rating) ** 2 for r in test) / len(test)) ** 0.5
    assert row.scored_rows == len(test) and abs(row.rmse - rmse) < 1e-9 and abs(about.rmse - rmse) < 1e-9
    for r in (row, about):
        assert (r.model_type, r["rank"], r.max_iter, r.reg_param) == ("ALS", 5, 30, 0.2)
        assert (r.num_users, r.num_products) == (users.count(), items.count())
    assert about.model_trained
    assert spark.read.parquet(str(tmp_path / "model/parameters")).first().blocks == fit.blocks


def test_shown_recommendations_match_the_factors(spark, sf001, run):
    users, items = run.index
    shown = jobs.show_recommendations(spark, sf001).collect()
    sampled = {r.user_id: r["rank"] for r in jobs.sample_users(spark, sf001).collect()}
    assert {r.user_id for r in shown} == set(sampled)
    factors = {r.id: np.array(r.features, dtype=np.float32) for r in run.factors.model.itemFactors.collect()}
    names = {r.item_idx: r.parent_asin for r in items.collect()}
    for user in sampled:
        idx = users.where(F.col("user_id") == user).first().user_idx
        own = np.array(run.factors.model.userFactors.where(F.col("id") == idx).first().features, dtype=np.float32)
        seen = {r.parent_asin for r in run.staged.where(F.col("user_id") == user).collect()}
        best = sorted((-float(own @ f), names[i]) for i, f in factors.items() if names[i] not in seen)[:5]
        mine = sorted((r for r in shown if r.user_id == user), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert np.allclose([r.predicted_rating for r in mine], [min(5, max(1, -s)) for s, _ in best], atol=1e-4)


def test_fits_are_sized_by_session_settings(spark, odd):
    run = Run(spark, odd)
    spark.conf.set("spark.reviewrec.factorBlocks", "3")
    spark.conf.set("spark.reviewrec.sentimentPartitions", "2")
    try:
        assert run.factors.blocks == 3 and run.sentiment.partitions == 2
    finally:
        spark.conf.unset("spark.reviewrec.factorBlocks")
        spark.conf.unset("spark.reviewrec.sentimentPartitions")
    run.release()


def test_no_training_task_grows_with_the_reviews():
    assert [partitions_for(n) for n in (10, 4_000_000, 4_000_001, 60_000_000)] == [4, 4, 5, 60]
