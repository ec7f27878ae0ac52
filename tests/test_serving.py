"""Candidate sets, ranking, display data and request serving against brute force."""

import itertools
import random

import pytest

from pyspark.sql import functions as F

from reviewrec.functions.ratings import clip_prediction, enhanced_rating, positive_probability
from reviewrec.operators.index import build_id_index
from reviewrec.operators.recommend import candidate_items, product_display, rated_items
from reviewrec.plans.serving import serve


def _world(spark, seed=3, users=12, items=30, reviews=150):
    rng = random.Random(seed)
    rows = []
    for rid in range(reviews):
        # u0 is a heavy reviewer who has seen most of the catalogue.
        u = "u00" if rid % 3 == 0 else f"u{rng.randint(1, users - 1):02d}"
        p = f"p{rng.randint(0, items - 1):02d}"
        title = None if p.endswith("7") else ("" if p.endswith("3") else f"title {p}")
        rows.append((rid, u, p, float(rng.randint(1, 5)), "text", title))
    staged = spark.createDataFrame(rows, "review_id long, user_id string, parent_asin string, rating double, text string, title string")
    requests = spark.createDataFrame(
        [(1, "u00", 5), (2, "u01", None), (3, "u01", 2), (4, "nobody", 5), (5, None, 5), (6, "u02", 0),
         (7, "u03", 400), (8, " u03", 5)],
        "request_id long, user_id string, num_items int",
    )
    return staged, requests


def _score(user_id, asin):
    return (hash((user_id, asin)) % 97) / 16.0


def test_serving_matches_brute_force(spark):
    staged, requests = _world(spark)
    users, items = build_id_index(staged)
    display = product_display(staged.withColumn("sentiment_score", F.lit(0.25)))
    table = {(u, p): _score(u, p) for u, p in itertools.product(
        [r.user_id for r in users.collect()], [r.parent_asin for r in items.collect()])}
    scores = spark.createDataFrame([(u, p, s) for (u, p), s in table.items()], "user_id string, parent_asin string, s double")

    def score_unseen(wants, seen):
        pairs = wants.join(users, "user_idx").join(scores, "user_id").join(items, "parent_asin")
        pairs = pairs.join(seen, ["user_idx", "item_idx"], "left_anti")
        from reviewrec.operators.ranking import top_n_per_group
        ranked = top_n_per_group(pairs, ["user_idx"], [F.col("s").desc(), F.col("parent_asin")], "n")
        return ranked.select("user_idx", "item_idx", F.col("s").alias("raw_prediction"))

    got = serve(staged, requests, users, items, display, score_unseen=score_unseen).collect()
    seen = {(r.user_id, r.parent_asin) for r in staged.collect()}
    catalogue = sorted(r.parent_asin for r in items.collect())
    want = []
    for req in requests.collect():
        if req.user_id not in {r.user_id for r in users.collect()}:
            continue
        n = 5 if req.num_items is None else req.num_items
        unseen = sorted((p for p in catalogue if (req.user_id, p) not in seen), key=lambda p: (-table[(req.user_id, p)], p))
        for rank, p in enumerate(unseen[: max(n, 0)], 1):
            want.append((req.request_id, rank, p, min(max(table[(req.user_id, p)], 1.0), 5.0)))
    assert sorted((r.request_id, r.rank, r.product_id, r.predicted_rating) for r in got) == sorted(want)
    assert {r.product_title for r in got if r.product_id.endswith(("3", "7"))} <= {"Unknown Product"}


@pytest.mark.parametrize("chunk", [4096, 3])
def test_capped_candidates_are_first_unseen_by_id(spark, chunk):
    staged, requests = _world(spark)
    users, items = build_id_index(staged)
    asked = requests.where("user_id is not null").select("user_id").distinct().join(users.select("user_id"), "user_id", "left_semi")
    rated = rated_items(staged, asked)
    got = candidate_items(asked, items, rated, max_candidates=4, chunk=chunk).collect()
    seen = {(r.user_id, r.parent_asin) for r in staged.collect()}
    idx = sorted((r.item_idx, r.parent_asin) for r in items.collect())
    want = []
    for u in {r.user_id for r in asked.collect()}:
        free = [(i, p) for i, p in idx if (u, p) not in seen][:4]
        want += [(u, p, i) for i, p in free]
    assert sorted((r.user_id, r.parent_asin, r.item_idx) for r in got) == sorted(want)


def test_display_picks_lowest_review_and_least_title(spark):
    rows = [(5, "p1", "b", 0.5), (5, "p1", "a", 0.5), (2, "p2", "", 0.1), (2, "p2", None, 0.1), (9, "p2", "x", 0.9),
            (4, "p3", "z", None)]
    df = spark.createDataFrame(rows, "review_id long, parent_asin string, title string, sentiment_score double")
    got = {r.parent_asin: (r.product_title, r.sentiment_score) for r in product_display(df).collect()}
    assert got == {"p1": ("a", 0.5), "p2": ("Unknown Product", 0.1), "p3": ("z", 0.0)}


def test_scalar_rules(spark):
    df = spark.createDataFrame([(0.2,), (3.5,), (5.7,), (None,)], "p double")
    assert [r.c for r in df.select(clip_prediction(F.col("p")).alias("c")).collect()] == [1.0, 3.5, 5.0, None]
    blend = spark.createDataFrame([(1.0, 0.0), (3.0, 0.5), (5.0, 1.0)], "r double, s double")
    got = [round(r.e, 12) for r in blend.select(enhanced_rating(F.col("r"), F.col("s")).alias("e")).collect()]
    assert got == [0.7, 2.85, 5.0]


def test_positive_probability_guards(spark):
    from pyspark.ml.linalg import Vectors, VectorUDT
    from pyspark.sql.types import StructField, StructType

    schema = StructType([StructField("v", VectorUDT())])
    df = spark.createDataFrame([(None,), (Vectors.dense([1.0]),), (Vectors.dense([0.2, 0.8]),)], schema)
    assert [r.p for r in df.select(positive_probability(F.col("v")).alias("p")).collect()] == [0.5, 0.5, 0.8]
