"""Write token ids in training order, as shards of fixed-size sequences.

The corpus is one stream of ids, cut into sequences of equal length. A keyed
Feistel permutation with cycle-walking gives every sequence its slot in the
training order: no shuffle list is kept, and any slot can be traced back. Slots
are written in ranges, one file each, so a reader at step n seeks to
``n * sequence_bytes`` and reads on; after a stop it resumes at the same place.
"""

from __future__ import annotations

import itertools
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class SlotOrder:
    """A keyed permutation of the numbers below ``size``."""

    ROUNDS = 6

    def __init__(self, size: int, key: int):
        self.size = size
        self.half = max(1, (max(1, size - 1).bit_length() + 1) // 2)
        self.keys = np.random.default_rng(key).integers(0, 2**63, self.ROUNDS, dtype=np.uint64)

    def _mixed(self, half: np.ndarray, key: np.uint64) -> np.ndarray:
        x = (half + key) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ x >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)
        return (x ^ x >> np.uint64(29)) & np.uint64((1 << self.half) - 1)

    def _walk(self, numbers: np.ndarray, keys: np.ndarray, forward: bool) -> np.ndarray:
        out, mask, bits = np.asarray(numbers, dtype=np.uint64).copy(), np.uint64((1 << self.half) - 1), np.uint64(self.half)
        open_ = np.arange(len(out))
        # The network permutes a power of four; numbers beyond the size walk on until they are back inside.
        while len(open_):
            left, right = out[open_] >> bits, out[open_] & mask
            for key in keys:
                left, right = (right, left ^ self._mixed(right, key)) if forward else (right ^ self._mixed(left, key), left)
            out[open_] = left << bits | right
            open_ = open_[out[open_] >= self.size]
        return out.astype(np.int64)

    def slot(self, sequence: np.ndarray) -> np.ndarray:
        return self._walk(sequence, self.keys, True)

    def sequence(self, slot: np.ndarray) -> np.ndarray:
        return self._walk(slot, self.keys[::-1], False)


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a folder name with or without a scheme."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), os.path.abspath(path))


def _stream(batches: Iterator[pa.RecordBatch], end: bytes, size: int) -> Iterator[tuple[bytes, int]]:
    """Sequences of ``size`` bytes from a task's documents, each with the id of the document it starts in."""
    held, starts = bytearray(), []
    for batch in batches:
        for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
            starts.append((len(held), doc_id))
            held += (ids.as_py() or b"") + end
            done = 0
            while len(held) - done >= size:
                while len(starts) > 1 and starts[1][0] <= done:
                    starts.pop(0)
                yield bytes(held[done:done + size]), starts[0][1]
                done += size
            if done:
                del held[:done]
                while len(starts) > 1 and starts[1][0] <= done:
                    starts.pop(0)
                starts = [(max(0, at - done), d) for at, d in starts]
    if held:
        yield bytes(held) + end * ((size - len(held)) // len(end)), starts[0][1]


def _cut(end: bytes, size: int):
    """Cuts a task's documents into sequences, numbered within the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, sequences = TaskContext.get().partitionId(), enumerate(_stream(batches, end, size))
        while made := list(itertools.islice(sequences, 1_024)):
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(made), pa.int32()), pa.array([n for n, _ in made], pa.int64()),
                 pa.array([d for _, (_, d) in made], pa.int64()), pa.array([s for _, (s, _) in made], pa.binary())],
                ["part", "number", "doc_id", "sequence"])

    return run


def write_in_training_order(
    docs: DataFrame, folder: str, key: int, end: bytes, id: str = "doc_id", ids: str = "ids",
    sequence_bytes: int = 4_096, shard_sequences: int = 4_096,
) -> DataFrame:
    """Write the ids of ``docs`` and return (slot, shard, byte_offset, doc_id, folder), one row per sequence.

    ``ids`` is a binary column of token ids, ``end`` the id that closes a document, in the same
    width. ``doc_id`` is the document a sequence starts in. Null ids count as an empty document, and
    repeated rows as documents of their own. Only the last sequence of each input partition is filled
    up, with ``end``. A new folder is made below ``folder``; its shards are named by number and replace nothing.

    ``docs`` is read once. Its sequences are stored with the number of the task that cut them, so their places
    depend on nothing that may change before the shards are written. The shards are written here, once; the
    result lists them from a stored table.
    """
    if sequence_bytes % len(end):
        raise ValueError("sequence_bytes must be a multiple of the id width")
    spark, target = docs.sparkSession, f"{folder.rstrip('/')}/training-order-{uuid.uuid4().hex}"
    docs.select(F.col(id).cast("long").alias("doc_id"), F.col(ids).cast("binary").alias("ids")).mapInArrow(
        _cut(end, sequence_bytes), "part int, number long, doc_id long, sequence binary",
    ).write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", 6).parquet(f"{target}/sequences")
    rows = spark.read.parquet(f"{target}/sequences")
    first, total = {}, 0
    for part, count in sorted(map(tuple, rows.groupBy("part").count().collect())):
        first[part], total = total, total + count
    order = SlotOrder(total, key)

    # Sequences cross the shuffle compressed: they are most of what it moves and stores.
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 3)
        for batch in batches:
            start = np.array([first[p] for p in batch.column(0).to_pylist()], dtype=np.int64)
            slots = order.slot(start + batch.column(1).to_numpy())
            packed = pa.array([codec.compress(s.as_buffer(), asbytes=True) for s in batch.column(3)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(slots), batch.column(2), packed], ["slot", "doc_id", "packed"])

    def write(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("slot")
        number = shard["shard"][0].as_py()
        system, path = storage(target)
        codec = pa.Codec("zstd")
        system.create_dir(path, recursive=True)
        # A repeated task writes its own file and moves it into place whole.
        part = f"{path}/.{number:08d}-{uuid.uuid4().hex}"
        with system.open_output_stream(part) as out:
            for packed in shard["packed"]:
                out.write(codec.decompress(packed.as_buffer(), sequence_bytes))
        system.move(part, f"{path}/{number:08d}.bin")
        return shard.select(["slot", "shard", "doc_id"])

    placed = rows.mapInArrow(place, "slot long, doc_id long, packed binary")
    shards = placed.withColumn("shard", F.floor(F.col("slot") / shard_sequences).cast("long"))
    shards.groupBy("shard").applyInArrow(write, "slot long, shard long, doc_id long").select(
        "slot", "shard", (F.pmod("slot", F.lit(shard_sequences)) * sequence_bytes).alias("byte_offset"),
        "doc_id", F.lit(target).alias("folder")).write.parquet(f"{target}/listing")
    return spark.read.parquet(f"{target}/listing")


def read_sequences(folder: str, start: int, count: int, sequence_bytes: int = 4_096, shard_sequences: int = 4_096) -> Iterator[bytes]:
    """``count`` sequences from slot ``start`` on, in training order."""
    system, path = storage(folder)
    while count > 0:
        shard, at = divmod(start, shard_sequences)
        with system.open_input_file(f"{path}/{shard:08d}.bin") as file:
            file.seek(at * sequence_bytes)
            here = min(count, shard_sequences - at)
            for _ in range(here):
                if not (sequence := file.read(sequence_bytes)):
                    return
                yield sequence
        start, count = start + here, count - here
