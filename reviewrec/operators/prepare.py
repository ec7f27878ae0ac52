"""Validation, staging join and current-version merge of raw reviews.

A review is usable when its user, product, rating and text are present and
the rating is a number. Nothing else is judged here: empty text, a 0.0
rating or a key with a stray space are kept, because those are facts of
the dump and later reports must count them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewrec.sources.schemas import REVIEW_COLUMNS

REVIEW_FIELDS = ["user_id", "parent_asin", "rating", "text"]
STAGED_COLUMNS = ["review_id", "user_id", "parent_asin", "rating", "text", "title"]

# Reasons in the order the checks run; the first failing one is reported.
VALIDATION_REASONS = ["null_user_id", "null_parent_asin", "null_rating", "nan_rating", "null_text"]


def validation_checks() -> list[tuple[str, Column]]:
    """(reason, failing condition) pairs in check order."""
    failed = [
        F.col("user_id").isNull(),
        F.col("parent_asin").isNull(),
        F.col("rating").isNull(),
        F.isnan(F.col("rating")),
        F.col("text").isNull(),
    ]
    return list(zip(VALIDATION_REASONS, failed))


def rejection_reason() -> Column:
    """Name of the first failing check, or null for a usable record."""
    reason = F.lit(None).cast("string")
    for name, failed in reversed(validation_checks()):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    return reason


def is_valid_review() -> Column:
    """True when user, product, rating and text are present and rating is not NaN."""
    return (
        F.col("user_id").isNotNull()
        & F.col("parent_asin").isNotNull()
        & F.col("rating").isNotNull()
        & ~F.isnan(F.col("rating"))
        & F.col("text").isNotNull()
    )


def quarantine_check(raw: DataFrame) -> DataFrame:
    """One row per raw record: review_id, ingested_at, is_valid, reason."""
    return raw.select(
        "review_id", "ingested_at", rejection_reason().alias("reason")
    ).select("review_id", "ingested_at", F.col("reason").isNull().alias("is_valid"), "reason")


def rejected_reviews(raw: DataFrame) -> DataFrame:
    """The unusable raw records, every column kept, with their reason."""
    return raw.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def prepare_reviews(raw: DataFrame, *also: str) -> DataFrame:
    """Usable records with review_id, the four review fields and the columns ``also``; repeats kept."""
    return raw.where(is_valid_review()).select("review_id", *REVIEW_FIELDS, *also)


def prepare_products(raw: DataFrame) -> DataFrame:
    """Catalogue rows with a key and a title; repeated listings kept."""
    return raw.select("parent_asin", "title").where(
        F.col("parent_asin").isNotNull() & F.col("title").isNotNull()
    )


def attach_titles(reviews: DataFrame, products: DataFrame, *also: str) -> DataFrame:
    """Left equi-join on parent_asin: each review once per listing, or once
    with a null title when the product has no listing.

    The catalogue grows with the reviews, so no broadcast is forced: adaptive
    execution broadcasts it when its measured size is small, and splits the
    bestseller's skewed partition of the review side otherwise.
    """
    joined = reviews.join(products, on="parent_asin", how="left")
    return joined.select(*STAGED_COLUMNS, *also)


def load_reviews(raw_reviews: DataFrame, raw_products: DataFrame, *also: str) -> DataFrame:
    """The staged working table: usable reviews with their product titles and the columns ``also`` of their records."""
    return attach_titles(prepare_reviews(raw_reviews, *also), prepare_products(raw_products), *also)


def head_sample(raw: DataFrame, n: int = 10000) -> DataFrame:
    """The first ``n`` raw records by (review_id, ingested_at), before validation.

    Rows equal in both keys are identical, so the slice is fully determined.
    Spark plans this as a bounded top-k (``TakeOrderedAndProject``).
    """
    return raw.orderBy("review_id", "ingested_at").limit(n)


def latest_versions(records: DataFrame) -> DataFrame:
    """One row per review_id: its record with the greatest ingested_at.

    ``max`` over a struct led by ingested_at is an associative, commutative
    and idempotent reduction, so Spark pre-aggregates it before the shuffle
    (a hot review cannot overload one task), and merging batches in any
    order or more than once gives the same table. Records equal in
    (review_id, ingested_at) are identical, so there is no tie to break.
    """
    others = [c for c in REVIEW_COLUMNS if c not in ("review_id", "ingested_at")]
    latest = F.max(F.struct("ingested_at", *others)).alias("v")
    return records.groupBy("review_id").agg(latest).select(
        "review_id", *[F.col(f"v.{c}").alias(c) for c in REVIEW_COLUMNS if c != "review_id"]
    ).select(*REVIEW_COLUMNS)


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of arriving records into a current-version table."""
    records = batch.select(*REVIEW_COLUMNS)
    if current is not None:
        records = current.select(*REVIEW_COLUMNS).unionByName(records)
    return latest_versions(records)
