"""Declared schemas of the three input tables.

Reading with a declared schema keeps a job from silently picking up a
changed footer type, and lets the streaming readers, which cannot infer a
schema, use the same definition as the batch readers.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

REVIEW_SCHEMA = StructType(
    [
        StructField("review_id", LongType()),
        StructField("user_id", StringType()),
        StructField("asin", StringType()),
        StructField("parent_asin", StringType()),
        StructField("rating", DoubleType()),
        StructField("title", StringType()),
        StructField("text", StringType()),
        StructField("images", ArrayType(StringType())),
        StructField("helpful_vote", LongType()),
        StructField("verified_purchase", BooleanType()),
        StructField("reviewed_at", TimestampType()),
        StructField("ingested_at", TimestampType()),
    ]
)

PRODUCT_SCHEMA = StructType(
    [
        StructField("parent_asin", StringType()),
        StructField("main_category", StringType()),
        StructField("title", StringType()),
        StructField("features", ArrayType(StringType())),
        StructField("description", ArrayType(StringType())),
        StructField("price", DoubleType()),
        StructField("store", StringType()),
        StructField("categories", ArrayType(StringType())),
        StructField("details", StringType()),
    ]
)

REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("user_id", StringType()),
        StructField("num_items", IntegerType()),
        StructField("requested_at", TimestampType()),
    ]
)

REVIEW_COLUMNS = [f.name for f in REVIEW_SCHEMA.fields]
