"""Validation, the staging join and the current-version merge on hand-made rows."""

import datetime as dt


from reviewrec.operators import prepare as prep
from reviewrec.plans import jobs
from reviewrec.sources.schemas import PRODUCT_SCHEMA, REVIEW_SCHEMA
from reviewrec.sources.versions import latest_version, merge_version

T0 = dt.datetime(2024, 1, 1)


def review(rid, user="AU1", asin="B01", rating=5.0, text="ok", at=T0, title="t"):
    return (rid, user, "B0X", asin, rating, title, text, [], 0, True, T0, at)


def product(asin, title):
    return (asin, None, title, [], [], None, None, [], "{}")


def test_reasons_follow_check_order(spark):
    rows = [
        review(1),
        review(2, user=None, asin=None),
        review(3, asin=None, rating=None),
        review(4, rating=None, text=None),
        review(5, rating=float("nan"), text=None),
        review(6, text=None),
        review(7, rating=0.0, text="  "),
        review(8, user="au1 "),
    ]
    df = spark.createDataFrame(rows, REVIEW_SCHEMA)
    got = {r.review_id: (r.is_valid, r.reason) for r in prep.quarantine_check(df).collect()}
    assert got == {
        1: (True, None), 2: (False, "null_user_id"), 3: (False, "null_parent_asin"),
        4: (False, "null_rating"), 5: (False, "nan_rating"), 6: (False, "null_text"),
        7: (True, None), 8: (True, None),
    }
    assert sorted(r.review_id for r in prep.prepare_reviews(df).collect()) == [1, 7, 8]


def test_staging_join_keeps_unmatched_and_doubles_relisted(spark):
    reviews = spark.createDataFrame(
        [review(1, asin="B01"), review(2, asin="B02"), review(3, asin="B03"), review(3, asin="B03")], REVIEW_SCHEMA
    )
    products = spark.createDataFrame(
        [product("B01", "one"), product("B01", "one again"), product("B02", None), product("B03", "")],
        PRODUCT_SCHEMA,
    )
    staged = prep.load_reviews(reviews, products)
    got = sorted((r.review_id, r.title) for r in staged.collect())
    assert got == [(1, "one"), (1, "one again"), (2, None), (3, ""), (3, "")]


def test_head_sample_orders_before_validation(spark):
    rows = [review(3), review(1, user=None), review(2, at=T0 + dt.timedelta(days=1)), review(2)]
    df = spark.createDataFrame(rows, REVIEW_SCHEMA)
    got = [(r.review_id, r.ingested_at) for r in prep.head_sample(df, 3).collect()]
    assert got == [(1, T0), (2, T0), (2, T0 + dt.timedelta(days=1))]


def test_merge_keeps_latest_and_is_order_free(spark):
    late = T0 + dt.timedelta(days=30)
    a = spark.createDataFrame([review(1, text="v1"), review(2, text="only")], REVIEW_SCHEMA)
    b = spark.createDataFrame([review(1, text="v2", rating=1.0, at=late), review(1, text="v1")], REVIEW_SCHEMA)

    def snapshot(df):
        return sorted((r.review_id, r.text, r.rating, r.ingested_at) for r in df.collect())

    forward = prep.merge_latest(prep.merge_latest(None, a), b)
    backward = prep.merge_latest(prep.merge_latest(None, b), a)
    repeated = prep.merge_latest(forward, b)
    want = [(1, "v2", 1.0, late), (2, "only", 5.0, T0)]
    assert snapshot(forward) == want
    assert snapshot(backward) == want
    assert snapshot(repeated) == want


def test_second_batch_merges_into_the_first_table(spark, tmp_path):
    late = T0 + dt.timedelta(days=30)
    batches = {
        "a": [review(1, text="v1"), review(2, text="only")],
        "b": [review(1, text="v2", at=late), review(3, text="new")],
    }
    for name, rows in batches.items():
        spark.createDataFrame(rows, REVIEW_SCHEMA).write.parquet(f"{tmp_path}/{name}/user_reviews.parquet")
    want = [(1, "v2"), (2, "only"), (3, "new")]
    for table, order in (("forward", "ab"), ("backward", "ba"), ("repeated", "abab")):
        for name in order:
            merged = jobs.review_upsert(spark, f"{tmp_path}/{name}", f"{tmp_path}/{table}")
        assert sorted((r.review_id, r.text) for r in merged.collect()) == want
    # A version whose write never finished is not read.
    (tmp_path / "forward" / "version-000000009-stopped").mkdir()
    assert latest_version(spark, f"{tmp_path}/forward").count() == 3


def test_a_small_batch_rewrites_only_the_parts_it_touches(spark, tmp_path):
    def parts():
        return set(latest_version(spark, f"{tmp_path}/table").inputFiles())

    rows = spark.createDataFrame([review(i, text="old") for i in range(200)], REVIEW_SCHEMA)
    merge_version(rows, f"{tmp_path}/table", "review_id", prep.merge_latest, parts=16)
    before = parts()
    opened = latest_version(spark, f"{tmp_path}/table")
    edit = spark.createDataFrame([review(7, text="new", at=T0 + dt.timedelta(days=1))], REVIEW_SCHEMA)
    merged = merge_version(edit, f"{tmp_path}/table", "review_id", prep.merge_latest)
    assert {r.review_id: r.text for r in merged.collect()} == {i: "new" if i == 7 else "old" for i in range(200)}
    assert len(before - parts()) == len(parts() - before) == 1 and len(before) > 10
    assert {r.text for r in opened.collect()} == {"old"}
    assert merge_version(edit.limit(0), f"{tmp_path}/table", "review_id", prep.merge_latest, parts=16).count() == 200
