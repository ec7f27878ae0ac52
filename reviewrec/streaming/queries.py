"""Streaming queries over arriving review records.

Sinks and their guarantees:

* Ingestion appends through Spark's file sink, which commits each
  micro-batch in its own log, so a replayed batch is never written twice.
* Running aggregates use ``foreachBatch`` and write each micro-batch's
  output to a new folder named by the batch id. Readers take one finished
  write of each batch, so a batch stopped mid-write is invisible until its
  replay completes, and a replayed one counts once.
* Current ratings are merged into a versioned table, batch by batch.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewrec.operators.features import with_cleaned_text
from reviewrec.operators.prepare import REVIEW_FIELDS, is_valid_review, rejection_reason
from reviewrec.operators.sentiment import score_sentiment
from reviewrec.sources.versions import finished_writes, latest_version, merge_version

STAGED_STREAM_COLUMNS = ["review_id", *REVIEW_FIELDS, "ingested_at"]


def _available_now(writer, checkpoint: str):
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)


def start_ingest(records: DataFrame, staged_path: str, quarantine_path: str, checkpoint: str) -> list[StreamingQuery]:
    """Append valid records to the staged table and the rest, with their
    reason, to the quarantine table. Returns the two running queries."""
    valid = records.where(is_valid_review()).select(*STAGED_STREAM_COLUMNS)
    rejected = records.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())
    q1 = _available_now(valid.writeStream.format("parquet").option("path", staged_path), f"{checkpoint}/staged").start()
    q2 = _available_now(
        rejected.writeStream.format("parquet").option("path", quarantine_path), f"{checkpoint}/quarantine"
    ).start()
    return [q1, q2]


def _write_batch_folder(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        rows.write.parquet(f"{out}/batch-{batch_id:012d}-{uuid.uuid4().hex}")

    return write


def read_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All finished micro-batches below ``out``, with their ``batch_id``."""
    schema = f"{schema}, batch_id long"
    batches = {name.rsplit("-", 1)[0]: name for name in finished_writes(spark, out)}
    paths = [f"{out}/{name}" for name in batches.values()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def start_rating_counts(records: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Running count of valid records per rating; every batch writes the
    complete table (one row per distinct rating, a handful of rows)."""
    counts = records.where(is_valid_review()).groupBy("rating").agg(F.count("*").alias("count"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_write_batch_folder(out))
    return _available_now(writer, checkpoint).start()


def latest_complete_table(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The table written by the last committed micro-batch of a complete-mode query."""
    written = read_batches(spark, out, schema)
    last = written.agg(F.max("batch_id")).first()[0]
    return written.where(F.col("batch_id") == last).drop("batch_id")


def start_daily_product_counts(
    records: DataFrame, out: str, checkpoint: str, allowed_lateness: str | None = None
) -> StreamingQuery:
    """Per (product, UTC day of writing, review): valid records seen so far.

    Keyed state lives in the state store; each micro-batch emits only the
    keys it changed (update mode). Without ``allowed_lateness`` no window is
    ever closed, so a record arriving months late still updates its day.
    """
    valid = records.where(is_valid_review())
    if allowed_lateness:
        valid = valid.withWatermark("reviewed_at", allowed_lateness)
    per_review = valid.groupBy("parent_asin", F.window("reviewed_at", "1 day").alias("w"), "review_id").agg(
        F.count("*").alias("records")
    )
    day = F.date_from_unix_date((F.unix_seconds(F.col("w.start")) / 86400).cast("int"))
    updates = per_review.select("parent_asin", day.alias("day"), "review_id", "records")
    writer = updates.writeStream.outputMode("update").foreachBatch(_write_batch_folder(out))
    return _available_now(writer, checkpoint).start()


def daily_product_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current (parent_asin, day, records, reviews) from the update log.

    Each review key's count is taken from the last batch that changed it;
    records sum those counts and reviews count the keys.
    """
    log = read_batches(spark, out, "parent_asin string, day date, review_id long, records long")
    latest = log.groupBy("parent_asin", "day", "review_id").agg(
        F.max_by("records", "batch_id").alias("records")
    )
    return latest.groupBy("parent_asin", "day").agg(
        F.sum("records").cast("bigint").alias("records"), F.count("*").alias("reviews")
    )


def _latest_ratings(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    rows = batch if current is None else current.unionByName(batch)
    others = [c for c in batch.columns if c != "review_id"]
    return rows.groupBy("review_id").agg(F.max(F.struct(*others)).alias("v")).select("review_id", "v.*")


def start_current_ratings(records: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Merge each micro-batch into ``table``, which holds the current version of every review.

    The table itself is the state. A micro-batch that is replayed after a stop changes nothing more.
    """
    versions = records.select("review_id", "ingested_at", is_valid_review().alias("counts"), "parent_asin", "rating")

    def merge(batch: DataFrame, _: int) -> None:
        merge_version(batch, table, "review_id", _latest_ratings)

    return _available_now(versions.writeStream.foreachBatch(merge), checkpoint).start()


def product_ratings(spark: SparkSession, table: str) -> DataFrame:
    """Per product: reviews whose current version is valid, and their mean stars."""
    current = latest_version(spark, table)
    if current is None:
        return spark.createDataFrame([], "parent_asin string, reviews long, avg_rating double")
    return current.where("counts").groupBy("parent_asin").agg(F.count("*").alias("reviews"), F.avg("rating").alias("avg_rating"))


def start_scoring(records: DataFrame, model: PipelineModel, out: str, checkpoint: str) -> StreamingQuery:
    """Score valid arriving records with an already fitted sentiment model
    and append (review_id, ingested_at, cleaned_text, sentiment_score)."""
    valid = with_cleaned_text(records.where(is_valid_review()).select("review_id", "ingested_at", "text"))
    scored = score_sentiment(model, valid).select("review_id", "ingested_at", "cleaned_text", "sentiment_score")
    return _available_now(scored.writeStream.format("parquet").option("path", out), checkpoint).start()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries to drain their input; re-raise failures."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
