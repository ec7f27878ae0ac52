"""Helpers shared by the operators of this package."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def per_process(key: str, build: Callable[[], object]) -> object:
    """``build()`` once per Python process, kept across tasks until two later ones replace it.

    Functions shipped by value get new module globals in every task, so what
    is costly to build (vocabularies, caches) is kept on one registered module.
    """
    store = sys.modules.setdefault("reviewrec_worker_store", types.ModuleType("reviewrec_worker_store"))
    kept = store.__dict__.setdefault("kept", {})
    if key not in kept:
        for oldest in list(kept)[:-1]:
            del kept[oldest]
        kept[key] = build()
    return kept[key]


def with_columns_from_arrow(
    rows: DataFrame, inputs: dict[str, str], fn: Callable[[dict[str, pa.Array]], dict[str, pa.Array | Iterable]],
    new: T.StructType,
) -> DataFrame:
    """``rows`` with the columns of ``new``, computed batch by batch from the columns named in ``inputs``.

    ``inputs`` maps the name ``fn`` uses to a column of ``rows``. An input column whose
    name equals a new one (ignoring case) is replaced. All other columns pass through unread.
    """
    made = {f.name.lower() for f in new}
    kept = [f for f in rows.schema.fields if f.name.lower() not in made]
    packed = rows.select(
        F.struct(*[F.col(f"`{f.name}`") for f in kept]).alias("unread columns"),
        *[F.col(f"`{c}`").alias(f"in_{k}") for k, c in inputs.items()],
    ) if kept else rows.select(F.struct(F.lit(0).alias("none")).alias("unread columns"),
                               *[F.col(f"`{c}`").alias(f"in_{k}") for k, c in inputs.items()])
    arrow_types = {f.name: _arrow_type(f.dataType) for f in new}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = fn({k: batch.column(f"in_{k}") for k in inputs})
            columns = [out[n] if isinstance(out[n], pa.Array) else pa.array(out[n], type=kind) for n, kind in arrow_types.items()]
            yield pa.RecordBatch.from_arrays([batch.column("unread columns"), *columns], ["unread columns", *arrow_types])

    schema = T.StructType([T.StructField("unread columns", packed.schema["unread columns"].dataType), *new])
    result = packed.mapInArrow(run, schema)
    return result.select(*[F.col("unread columns").getField(f.name).alias(f.name) for f in kept], *[f.name for f in new])


def slices(batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in runs of about ``max_bytes``, so that results of long texts don't pile up."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * max_bytes / max(max_bytes, batch.nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    simple = {T.StringType: pa.string(), T.BinaryType: pa.binary(), T.LongType: pa.int64(), T.IntegerType: pa.int32(),
              T.DoubleType: pa.float64(), T.BooleanType: pa.bool_(), T.FloatType: pa.float32()}
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow_type(kind.elementType))
    return simple[type(kind)]


def shared_folder(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir, which all executors share."""
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set: point it at a folder all executors share")
    return folder


def checkpointed(rows: DataFrame) -> DataFrame:
    """``rows`` written to the cluster's shared checkpoint folder, with their lineage cut."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def spread(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` dealt to as many tasks as the session shuffles to.

    For narrow rows that each make much work: by their size alone they would be merged into a few tasks.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)
