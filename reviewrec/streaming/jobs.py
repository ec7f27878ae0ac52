"""Streaming jobs over a data directory: the review table is read as a
stream of arriving records, drained, and the resulting table returned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewrec.plans.context import run_for
from reviewrec.plans.workspace import new_run_folder
from reviewrec.sources.tables import REVIEWS, table_path
from reviewrec.streaming import queries as sq
from reviewrec.streaming.sources import review_stream

_STAGED_SCHEMA = "review_id long, user_id string, parent_asin string, rating double, text string, ingested_at timestamp"


def review_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid streamed records and quarantine the rest; return the staged table."""
    root = new_run_folder(spark, "review_stream")
    records = review_stream(spark, table_path(data_dir, REVIEWS))
    sq.await_all(sq.start_ingest(records, f"{root}/staged", f"{root}/quarantine", f"{root}/checkpoints"))
    return spark.read.schema(_STAGED_SCHEMA).parquet(f"{root}/staged")


def streaming_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of valid records per rating, after the stream is drained."""
    root = new_run_folder(spark, "rating_counts")
    records = review_stream(spark, table_path(data_dir, REVIEWS))
    sq.await_all([sq.start_rating_counts(records, f"{root}/out", f"{root}/checkpoint")])
    return sq.latest_complete_table(spark, f"{root}/out", "rating double, count long")


def streaming_daily_product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and distinct reviews per product and day of writing."""
    root = new_run_folder(spark, "daily_product_reviews")
    records = review_stream(spark, table_path(data_dir, REVIEWS))
    sq.await_all([sq.start_daily_product_counts(records, f"{root}/out", f"{root}/checkpoint")])
    return sq.daily_product_counts(spark, f"{root}/out")


def live_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and mean stars of every product, each review counted once in its latest version."""
    root = new_run_folder(spark, "live_product_ratings")
    records = review_stream(spark, table_path(data_dir, REVIEWS))
    sq.await_all([sq.start_current_ratings(records, f"{root}/current", f"{root}/checkpoint")])
    return sq.product_ratings(spark, f"{root}/current")


def streaming_sentiment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed records scored by the batch-fitted sentiment model."""
    model = run_for(spark, data_dir).sentiment.model
    root = new_run_folder(spark, "scored_stream")
    records = review_stream(spark, table_path(data_dir, REVIEWS))
    sq.await_all([sq.start_scoring(records, model, f"{root}/out", f"{root}/checkpoint")])
    return spark.read.schema(
        "review_id long, ingested_at timestamp, cleaned_text string, sentiment_score double"
    ).parquet(f"{root}/out")
