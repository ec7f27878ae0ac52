"""Streaming jobs stopped and restarted on the same checkpoint lose and
repeat nothing, and agree with the batch results."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from reviewrec.operators.prepare import is_valid_review, latest_versions
from reviewrec.sources.schemas import REVIEW_SCHEMA
from reviewrec.streaming import queries as sq
from reviewrec.streaming.sources import review_stream


def _arrivals(spark, odd, parts=4):
    """The odd table split into ``parts`` files by arrival order."""
    raw = spark.read.schema(REVIEW_SCHEMA).parquet(f"{odd}/user_reviews.parquet")
    tagged = raw.withColumn("_p", F.ntile(parts).over(Window.orderBy("ingested_at", "review_id")))
    root = tempfile.mkdtemp(prefix="arrivals-")
    for i in range(1, parts + 1):
        tagged.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(f"{root}/part{i}")
    return raw, root


def _land(root, inbox, i):
    src = f"{root}/part{i}"
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(f"{src}/{name}", f"{inbox}/{i}-{name}")


def test_ingest_resumes_without_loss_or_repeats(spark, odd):
    raw, root = _arrivals(spark, odd)
    inbox = tempfile.mkdtemp(prefix="inbox-")
    out = tempfile.mkdtemp(prefix="staged-")
    for batch in ([1, 2], [3], [4]):
        for i in batch:
            _land(root, inbox, i)
        records = review_stream(spark, inbox, max_files_per_trigger=1)
        sq.await_all(sq.start_ingest(records, f"{out}/staged", f"{out}/quarantine", f"{out}/ck"))
    staged = spark.read.parquet(f"{out}/staged")
    want = raw.where(is_valid_review()).select(*sq.STAGED_STREAM_COLUMNS)
    assert staged.exceptAll(want).count() == 0 and want.exceptAll(staged).count() == 0
    rejected = spark.read.parquet(f"{out}/quarantine")
    assert rejected.count() == raw.count() - want.count()


def test_running_counts_survive_restarts(spark, odd):
    raw, root = _arrivals(spark, odd, parts=3)
    inbox = tempfile.mkdtemp(prefix="inbox-")
    out = tempfile.mkdtemp(prefix="counts-")
    for i in (1, 2, 3):
        _land(root, inbox, i)
        records = review_stream(spark, inbox)
        sq.await_all([
            sq.start_rating_counts(records, f"{out}/ratings", f"{out}/ck-ratings"),
            sq.start_daily_product_counts(records, f"{out}/daily", f"{out}/ck-daily"),
        ])
    valid = raw.where(is_valid_review())
    ratings = sq.latest_complete_table(spark, f"{out}/ratings", "rating double, count long")
    want = valid.groupBy("rating").agg(F.count("*").alias("count"))
    assert sorted(ratings.collect()) == sorted(want.collect())
    daily = sq.daily_product_counts(spark, f"{out}/daily")
    day = F.date_from_unix_date((F.unix_seconds("reviewed_at") / 86400).cast("int"))
    want_daily = valid.groupBy("parent_asin", day.alias("day")).agg(
        F.count("*").alias("records"), F.countDistinct("review_id").alias("reviews")
    )
    assert sorted(daily.collect()) == sorted(want_daily.collect())


def test_streamed_scores_equal_batch_scores(spark, odd):
    from reviewrec.plans.context import run_for
    from reviewrec.streaming import jobs as stream_jobs

    streamed = stream_jobs.streaming_sentiment_scoring(spark, odd)
    raw = spark.read.schema(REVIEW_SCHEMA).parquet(f"{odd}/user_reviews.parquet")
    assert streamed.count() == raw.where(is_valid_review()).count()
    batch = run_for(spark, odd).scored_texts.select("cleaned_text", F.col("sentiment_score").alias("batch_score")).distinct()
    joined = streamed.join(batch, "cleaned_text")
    assert joined.where(F.abs(F.col("sentiment_score") - F.col("batch_score")) > 1e-12).count() == 0
    assert joined.select("review_id", "ingested_at").distinct().count() == streamed.select("review_id", "ingested_at").distinct().count()


def _stop_after_first_batch(query):
    import time

    while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] < 0):
        time.sleep(0.05)
    query.stop()


def test_stopping_mid_backlog_and_resuming_counts_each_record_once(spark, odd):
    raw, root = _arrivals(spark, odd, parts=5)
    inbox = tempfile.mkdtemp(prefix="inbox-")
    out = tempfile.mkdtemp(prefix="resume-")
    for i in range(1, 6):
        _land(root, inbox, i)
    first = review_stream(spark, inbox, max_files_per_trigger=1)
    queries = sq.start_ingest(first, f"{out}/staged", f"{out}/quarantine", f"{out}/ck") + [
        sq.start_daily_product_counts(first, f"{out}/daily", f"{out}/ck-daily")
    ]
    for q in queries:
        _stop_after_first_batch(q)
    again = review_stream(spark, inbox, max_files_per_trigger=1)
    sq.await_all(sq.start_ingest(again, f"{out}/staged", f"{out}/quarantine", f"{out}/ck") + [
        sq.start_daily_product_counts(again, f"{out}/daily", f"{out}/ck-daily")
    ])
    valid = raw.where(is_valid_review())
    staged = spark.read.parquet(f"{out}/staged")
    want = valid.select(*sq.STAGED_STREAM_COLUMNS)
    assert staged.exceptAll(want).count() == 0 and want.exceptAll(staged).count() == 0
    day = F.date_from_unix_date((F.unix_seconds("reviewed_at") / 86400).cast("int"))
    want_daily = valid.groupBy("parent_asin", day.alias("day")).agg(
        F.count("*").alias("records"), F.countDistinct("review_id").alias("reviews")
    )
    assert sorted(sq.daily_product_counts(spark, f"{out}/daily").collect()) == sorted(want_daily.collect())


def test_edited_reviews_correct_live_ratings_across_restarts(spark, odd):
    raw, root = _arrivals(spark, odd, parts=3)
    inbox, out = tempfile.mkdtemp(prefix="inbox-"), tempfile.mkdtemp(prefix="live-")
    for part in (3, 1, 2):
        _land(root, inbox, part)
        sq.await_all([sq.start_current_ratings(review_stream(spark, inbox), f"{out}/log", f"{out}/ck")])
    # A write that was stopped half-way leaves a folder without a success mark.
    os.mkdir(f"{out}/log/batch-000000000009-stopped")
    current = latest_versions(raw).where(is_valid_review())
    want = current.groupBy("parent_asin").agg(F.count("*"), F.avg("rating"))
    assert sorted(sq.product_ratings(spark, f"{out}/log").collect()) == sorted(want.collect())
