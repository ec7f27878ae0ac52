"""Dense integer ids for user and product keys, and the rating matrix.

ALS needs 32-bit ids. Ids are assigned in ascending binary order of the key
without any single-task step: the distinct keys are range-partitioned (Spark
samples the bounds, so partitions are balanced whatever the key
distribution), sorted within each partition and numbered by position; the
numbering is frozen with a reliable checkpoint, and each partition's offset
is the running total of the partitions before it, a table with one row per
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def dense_index(keys: DataFrame, key: str, idx_col: str = "idx", partitions: int | None = None) -> DataFrame:
    """(key, idx): distinct non-null keys numbered 0.. in binary order."""
    spark = keys.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    ranged = distinct.repartitionByRange(n, F.col(key)).sortWithinPartitions(key)
    slotted = ranged.withColumn("_slot", F.monotonically_increasing_id()).checkpoint()
    parts = slotted.select(
        key,
        F.shiftright(F.col("_slot"), _POSITION_BITS).alias("_part"),
        (F.col("_slot") - F.shiftleft(F.shiftright(F.col("_slot"), _POSITION_BITS), _POSITION_BITS)).alias("_pos"),
    )
    sizes = parts.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: bounded by the partition count, not the data.
    return parts.join(F.broadcast(offsets), "_part").select(
        key, (F.col("_offset") + F.col("_pos")).cast("int").alias(idx_col)
    )


def build_id_index(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(user_id, user_idx) and (parent_asin, item_idx) over the staged rows."""
    users = dense_index(staged, "user_id", "user_idx")
    items = dense_index(staged, "parent_asin", "item_idx")
    return users, items


def id_index_table(users: DataFrame, items: DataFrame) -> DataFrame:
    """Both dictionaries in one long table: kind, key, idx."""
    return users.select(F.lit("user").alias("kind"), F.col("user_id").alias("key"), F.col("user_idx").alias("idx")).unionByName(
        items.select(F.lit("product").alias("kind"), F.col("parent_asin").alias("key"), F.col("item_idx").alias("idx"))
    )


def apply_index(df: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Adds user_idx and item_idx by inner joins; unmapped rows are dropped."""
    return df.join(users, "user_id").join(items, "parent_asin")


def rating_triples(indexed: DataFrame, rating_col: str = "enhanced_rating") -> DataFrame:
    """(user, item, rating) per row; repeated pairs are all kept."""
    return indexed.select(
        F.col("user_idx").alias("user"), F.col("item_idx").alias("item"), F.col(rating_col).alias("rating")
    )


def filter_sparse(df: DataFrame, min_user: int = 3, min_item: int = 3) -> DataFrame:
    """One pass: rows of users with >= min_user rows, then of products with
    >= min_item of the remaining rows. Not a repeated k-core."""
    users = df.groupBy("user_id").count().where(F.col("count") >= min_user).select("user_id")
    step1 = df.join(users, "user_id", "left_semi")
    items = step1.groupBy("parent_asin").count().where(F.col("count") >= min_item).select("parent_asin")
    return step1.join(items, "parent_asin", "left_semi")


def matrix_stats(staged: DataFrame) -> DataFrame:
    """Users, products, cells (users x products), distinct filled pairs,
    density and sparsity; density and sparsity are null with no cells.

    Pairs are made distinct once and summed up by user; products are counted beside them.
    """
    pairs = staged.select("user_id", "parent_asin").distinct().groupBy("user_id").agg(F.count("*").alias("pairs"))
    products = staged.select("parent_asin").distinct()
    none = F.lit(0).cast("long")
    parts = pairs.select(F.lit(1).alias("users"), none.alias("products"), "pairs").unionByName(
        products.select(F.lit(0).alias("users"), F.lit(1).alias("products"), none.alias("pairs")))
    sizes = parts.agg(*[F.coalesce(F.sum(c), none).alias(name) for c, name in (
        ("users", "num_users"), ("products", "num_products"), ("pairs", "filled_pairs"))])
    cells = F.col("num_users") * F.col("num_products")
    density = F.when(cells > 0, F.col("filled_pairs") / cells.cast("double"))
    return sizes.select(
        F.col("num_users").cast("bigint"), F.col("num_products").cast("bigint"),
        cells.cast("bigint").alias("matrix_cells"), F.col("filled_pairs").cast("bigint"),
        density.alias("density"), (F.lit(1.0) - density).alias("sparsity"),
    )
