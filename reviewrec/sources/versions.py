"""Tables kept as versions or batches in sub-folders of one folder.

A sub-folder counts once Spark has marked its write as finished, so readers never
see a write that was stopped half-way. Nothing is ever replaced or removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewrec.sources.tables import balanced


def finished_writes(spark: SparkSession, folder: str) -> list[str]:
    """Names of the sub-folders of ``folder`` whose write finished, in order of name."""
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    root = path_of(folder)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(root):
        return []
    found = [status.getPath() for status in files.listStatus(root)]
    return sorted(path.getName() for path in found if files.exists(path_of(path, "_SUCCESS")))


def _newest(spark: SparkSession, folder: str) -> tuple[int, int | None, dict[int, str]]:
    """(number, parts, path below ``folder`` of each part that has rows) of the newest finished version; (0, None, {}) before the first."""
    names = [name for name in finished_writes(spark, folder) if name.startswith("version-")]
    if not names:
        return 0, None, {}
    listed = spark.read.parquet(f"{folder}/{names[-1]}").select("part", "path", "parts").collect()
    return int(names[-1].split("-")[1]), listed[0]["parts"], {row["part"]: row["path"] for row in listed}


def latest_version(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest finished version of a table, or None before the first."""
    held = _newest(spark, folder)[2]
    return spark.read.parquet(*[f"{folder}/{path}" for path in held.values()]) if held else None


def merge_version(
    batch: DataFrame, folder: str, key: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame], parts: int = 64,
) -> DataFrame:
    """Merge ``batch`` into the table in ``folder``, publish the result as its next version and return it.

    Rows lie in ``parts`` parts by a hash of ``key``. Only parts that keys of ``batch`` fall in are read, given
    to ``merge(current, batch)`` and written anew; a version is a list of where each part lies. A table keeps
    the number of parts it began with: many, if batches are small. Readers keep the version they opened,
    and a merge that was stopped half-way changes nothing. One writer at a time may merge.
    """
    spark = batch.sparkSession
    number, before, held = _newest(spark, folder)
    parts = before or parts
    part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
    touched = {row[0] for row in batch.select(part).distinct().collect()}
    if not touched:
        return latest_version(spark, folder) if held else batch
    old = [f"{folder}/{held[p]}" for p in touched & held.keys()]
    merged = merge(spark.read.schema(batch.schema).parquet(*old) if old else None, batch)
    data = f"data/{uuid.uuid4().hex}"
    balanced(merged.withColumn("part", part), "part").write.partitionBy("part").parquet(f"{folder}/{data}")
    held |= {p: f"{data}/part={p}" for p in touched}
    spark.createDataFrame([(p, path, parts) for p, path in sorted(held.items())], "part int, path string, parts int").coalesce(1) \
        .write.parquet(f"{folder}/version-{number + 1:09d}-{uuid.uuid4().hex}")
    return spark.read.schema(batch.schema).parquet(*[f"{folder}/{path}" for path in held.values()])
