"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction on the sphere; it holds the vectors inside a cap around
it. Directions come from a product code: each half of the dimensions has its own
random unit vectors, and any pair of them is a direction. List decoding finds
all directions whose cap holds a vector without trying them one by one. Close
vectors share caps, so candidates meet by a join on filters and are verified by
their cosine. Equal vectors are compared once, whatever their number. A cap with
very many vectors is compared in blocks, and a pair that shares several caps
counts only in the first, so neither pairs nor groups are ever listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrec.llm.common import checkpointed, per_process, spread
from reviewrec.llm.components import connected_components
from reviewrec.llm.topk import usable

CODE_SIZE = 256
CAP = 0.62
LEAST_FILTERS = 12
BLOCK = 2_048


def product_code(dimensions: int, seed: int = 7) -> list[np.ndarray]:
    """Random unit vectors for each half of the dimensions."""
    rng = np.random.default_rng([seed, dimensions])
    code = [rng.standard_normal((CODE_SIZE, n)) for n in (dimensions // 2, dimensions - dimensions // 2) if n]
    return [c / np.linalg.norm(c, axis=1, keepdims=True) for c in code]


def filters_of(vectors: np.ndarray, code: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(row, filter) for all directions within the cap around each unit vector.

    A vector with fewer than ``LEAST_FILTERS`` widens its cap until it has as many.
    """
    if len(code) == 1:
        code = [code[0], np.zeros((1, 0))]
    half = code[0].shape[1]
    first, second = vectors[:, :half] @ code[0].T / 2**0.5, vectors[:, half:] @ code[1].T / 2**0.5
    reach = np.full(len(vectors), CAP)
    wanted = min(LEAST_FILTERS, first.shape[1] * second.shape[1])
    open_, rows, filters = np.arange(len(vectors)), [], []
    while len(open_):
        # Only codewords that reach the cap together with the best of the other half can be in the list.
        at, i = np.nonzero(first[open_] >= (reach[open_] - second[open_].max(axis=1))[:, None])
        pair, j = np.nonzero(second[open_[at]] >= (reach[open_[at]] - first[open_[at], i])[:, None])
        enough = np.bincount(at[pair], minlength=len(open_)) >= wanted
        keep = enough[at[pair]]
        rows.append(open_[at[pair]][keep])
        filters.append((i[pair] * second.shape[1] + j)[keep])
        open_ = open_[~enough]
        reach[open_] -= 0.02
    return np.concatenate(rows or [np.empty(0, int)]), np.concatenate(filters or [np.empty(0, int)])


def _unit(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            part = batch.slice(start, 512)
            vectors = _unit(part.column("vector"))
            size = vectors.shape[1]
            rows, filters = filters_of(vectors, per_process(f"cap-code:{size}", lambda: product_code(size)))
            order = np.lexsort((filters, rows))
            ends = np.cumsum(np.bincount(rows, minlength=len(vectors)))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(filters[order], pa.int32()))
            yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "filters"])


def _compare(least_cosine: float):
    """Per member of every bucket: copies of its partners not met in an earlier filter, and its group's smallest id."""
    def bucket(rows: pa.Table) -> pa.RecordBatch | None:
        ids, copies, block = (rows[c].to_numpy() for c in ("id", "copies", "block"))
        unit = _unit(rows["vector"].combine_chunks())
        close = unit @ unit.T >= least_cosine
        np.fill_diagonal(close, False)
        if rows["low"][0].as_py() != rows["high"][0].as_py():
            close &= block[:, None] != block
        linked = np.flatnonzero(close.any(axis=1))
        if not len(linked):
            return None
        close, ids = close[np.ix_(linked, linked)], ids[linked]
        lists = rows["filters"].combine_chunks().take(pa.array(linked))
        filters = lists.flatten().to_numpy()
        owner = np.repeat(np.arange(len(linked)), lists.value_lengths().to_numpy())
        owner, filters = owner[filters < rows["filter"][0].as_py()], filters[filters < rows["filter"][0].as_py()]
        earlier, column, shared = np.unique(filters, return_inverse=True, return_counts=True)
        met = np.zeros_like(close)
        for at in range(0, len(earlier), 4096):
            here = (column >= at) & (column < at + 4096) & (shared[column] > 1)
            member = np.zeros((len(linked), min(4096, len(earlier) - at)), dtype=np.float32)
            member[owner[here], column[here] - at] = 1
            met |= member @ member.T > 0
        partners = (close & ~met) @ copies[linked]
        group, before = ids.copy(), None
        while before is None or (group != before).any():
            before = group
            group = np.minimum(group, np.where(close, group, np.iinfo(np.int64).max).min(axis=1))
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(partners.astype(np.int64)), pa.array(group)], ["id", "partners", "group"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        keys = ["label", "filter", "low", "high"]
        for batch in batches:
            key = np.stack([batch.column(k).to_numpy() for k in keys])
            starts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
            if held and [held[-1].column(k)[-1].as_py() for k in keys] != key[:, 0].tolist():
                starts = np.concatenate([[0], starts])
            done = 0
            for start in starts.tolist():
                held.append(batch.slice(done, start - done))
                if sum(h.num_rows for h in held) > 1 and (out := bucket(pa.Table.from_batches(held))) is not None:
                    yield out
                held, done = [], start
            held.append(batch.slice(done))
        if sum(h.num_rows for h in held) > 1 and (out := bucket(pa.Table.from_batches(held))) is not None:
            yield out

    return run


def near_duplicate_vectors(
    vectors: DataFrame, least_cosine: float = 0.98, id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``vectors``.

    Vectors of one label with a cosine of ``least_cosine`` or more are linked. ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest id reachable, and
    ``kept`` marks the row that names its component. Rows whose label or vector is null, or
    whose vector is zero, empty or holds null or non-finite components, link with nothing.
    """
    rows = vectors.select(F.col(id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    usable_row = F.col("label").isNotNull() & usable("vector") & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("usable", F.coalesce(usable_row, F.lit(False)))
    classes = checkpointed(rows.where("usable").groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                           .select("id", "copies", F.xxhash64("label").alias("label_key"), "label", "vector"))
    plain = spread(classes.select("id", "copies", F.col("label_key").alias("label"), "vector"), "id")
    schema = "id long, copies long, label long, vector array<" + dict(classes.dtypes)["vector"][6:-1] + ">, filters array<int>"
    members = checkpointed(plain.mapInArrow(_assign, schema))
    in_filters = members.select("*", F.explode("filters").alias("filter"))
    sizes = in_filters.groupBy("label", "filter").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("long")
    dealt = (
        in_filters.join(sizes, ["label", "filter"]).withColumn("block", F.pmod(F.xxhash64("id"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("label", "filter", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "id", "copies", "block", "vector", "filters")
    )
    keys = ["label", "filter", "low", "high"]
    found = checkpointed(dealt.repartition(*keys).sortWithinPartitions(*keys)
                         .mapInArrow(_compare(least_cosine), "id long, partners long, group long"))
    groups = connected_components(found.where("id <> group"), "id", "group")
    links = found.groupBy("id").agg(F.sum("partners").alias("partners"))
    summary = classes.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("label").alias("class_label"), F.col("vector").alias("class_vector"),
        (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    same = F.col("usable") & (F.col("label") == F.col("class_label")) & (F.col("vector") == F.col("class_vector"))
    return rows.join(summary, same, "left").select(
        F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").cast("long").alias("component_id"),
    ).withColumn("kept", F.col(id) == F.col("component_id"))
