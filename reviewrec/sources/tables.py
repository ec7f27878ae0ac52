"""Batch readers and the Parquet staging sink.

Each table is a Parquet file or folder named after it inside a data
directory. Readers apply the declared schema, so column pruning and filter
pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewrec.sources.schemas import PRODUCT_SCHEMA, REQUEST_SCHEMA, REVIEW_SCHEMA

REVIEWS = "user_reviews"
PRODUCTS = "product_meta"
REQUESTS = "rec_requests"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw review records, every stored row."""
    return spark.read.schema(REVIEW_SCHEMA).parquet(table_path(data_dir, REVIEWS))


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw catalogue listings, every stored row."""
    return spark.read.schema(PRODUCT_SCHEMA).parquet(table_path(data_dir, PRODUCTS))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The queue of recommendation requests."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(table_path(data_dir, REQUESTS))


def stage_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    The default mode refuses to replace an existing table, so a staging run
    never overwrites data it did not write.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def balanced(df: DataFrame, key: str) -> DataFrame:
    """``df`` dealt by ``key`` to as many tasks as its measured size asks for, however much that is.

    Adaptive execution merges small parts and splits large ones around
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``, a single heavy key included.
    """
    return df.hint("rebalance", key)
