"""Seeded hashing for splits that do not depend on partitioning.

``randomSplit`` draws per partition, so its rows change when the input is
repartitioned. Hashing a seed with the row key gives the same side for the
same key on any cluster, and every copy of a record lands on one side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_int32(text: Column) -> Column:
    """Unsigned value of the first 8 hex digits of the MD5 of ``text``."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def seeded_bucket(key: Column, seed: int = 42, buckets: int = 100) -> Column:
    """Bucket 0..buckets-1 of ``key`` (written in decimal) under ``seed``."""
    salted = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.pmod(md5_int32(salted), F.lit(buckets))


def seeded_split(key: Column, train_share: float = 0.8, seed: int = 42) -> Column:
    """'train' for the first ``train_share`` of buckets, else 'test'."""
    cut = int(round(train_share * 100))
    return F.when(seeded_bucket(key, seed) < cut, F.lit("train")).otherwise(F.lit("test"))
