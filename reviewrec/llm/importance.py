"""Draw documents that resemble a target collection, by importance resampling and a distributed radix sort.

Every run of words falls into one of a fixed number of buckets. How much more often a
bucket occurs in the target than in the corpus gives its gain; a document's weight is the
mean gain of its features. Adding noise with a Gumbel distribution and taking the highest
scores draws documents with odds that follow their weights, without replacement.

The documents are ranked by a least-significant-digit radix sort over the digits of
(score, id). One pass counts the digit's values in every block of rows, sums the counts
over all smaller values and earlier blocks, and so knows where each row goes; rows with
equal digits keep their order. Blocks have a fixed size whatever the keys are, so no key,
however common, gathers in one task, and every pass is written to the shared folder.
"""

from __future__ import annotations

import hashlib
import math
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewrec.llm.common import checkpointed, shared_folder, slices, with_columns_from_arrow

DIGIT_BITS = 12
BLOCK_BITS = 16
_LETTERS = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
_AS_WORDS = bytes((b | 0x20) if 0x41 <= b <= 0x5A else b if b in _LETTERS else 0x20 for b in range(256))


def features(text: bytes | None, longest: int, buckets: int) -> np.ndarray:
    """Bucket of every run of 1 to ``longest`` words of a UTF-8 text, repeats included.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
    """
    words = (text or b"").translate(_AS_WORDS).split()
    runs = words if longest == 1 else [b" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return np.fromiter(map(zlib.crc32, runs), dtype=np.uint32, count=len(runs)) % buckets


def with_features(docs: DataFrame, text: str, longest: int, buckets: int) -> DataFrame:
    """``docs`` with ``features`` (buckets as 32-bit integers in binary) instead of their text, and ``n_words``."""
    def run(columns: dict[str, pa.Array]) -> dict:
        found = [features(t, longest, buckets) for t in columns["text"].cast(pa.binary()).to_pylist()]
        # Runs of n words are n - 1 fewer than the words.
        short = sum(range(longest))
        words = [(len(f) + short) // longest if len(f) >= short else _words_of(len(f)) for f in found]
        return {"features": [f.astype("<u4").tobytes() for f in found], "n_words": words}

    rows = with_columns_from_arrow(docs, {"text": text}, run, T.StructType().add("features", T.BinaryType()).add("n_words", T.LongType()))
    return rows.drop(text)


def _words_of(n_features: int) -> int:
    """Words of a text shorter than the longest run: n words have n * (n + 1) / 2 runs."""
    return (math.isqrt(8 * n_features + 1) - 1) // 2


def bucket_counts(rows: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows fall into each bucket. One count for each bucket reaches the driver."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for found in batch.column(0):
                counts += np.bincount(np.frombuffer(found.as_buffer() or b"", dtype="<u4"), minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(counts[held])], ["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    for row in rows.select("features").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus."""
    s, t, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log(float((b + 1) * (s + buckets)) / float((a + 1) * (t + buckets))))
                     for a, b in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def noise(seed: int, id: int) -> int:
    """Thousandths of a draw from the Gumbel distribution that depends on the seed and the id alone."""
    h = int(hashlib.sha256(f"{seed}:{id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def radix_sorted(rows: DataFrame, high: Column, low: Column) -> DataFrame:
    """``rows`` with ``position``, their place from 0 on in the order of two whole numbers, ``high`` first.

    Rows equal in both are placed side by side in the order they are stored. Only digits in which
    the keys differ are sorted by. Nothing but the counts of one pass is ever summed up, and the sum over
    a digit's values has at most 4,096 terms.
    """
    # Without the sign bit's meaning, the order of signed numbers is that of their bits.
    unsigned = [key.cast("long").bitwiseXOR(F.lit(-(2**63))) for key in (low, high)]
    rows = checkpointed(rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), unsigned[0].alias("key0"),
                                    unsigned[1].alias("key1"), F.monotonically_increasing_id().alias("position")))
    spans = rows.agg(*[F.bit_or(k).bitwiseXOR(F.bit_and(k)).alias(k) for k in ("key0", "key1")]).first()
    digits = [(k, at) for k in ("key0", "key1") for at in range(0, 64, DIGIT_BITS)
              if ((spans[k] or 0) % 2**64) >> at & ((1 << DIGIT_BITS) - 1)]
    schema = rows.schema
    for key, at in digits or [("key0", 0)]:
        block = F.shiftrightunsigned("position", BLOCK_BITS).alias("block")
        digit = F.shiftrightunsigned(key, at).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)).cast("int").alias("digit")
        counts = rows.groupBy(block, digit).agg(F.count("*").alias("n"))
        smaller = counts.groupBy("digit").agg(F.sum("n").alias("n")).select(
            "digit", (F.sum("n").over(Window.orderBy("digit")) - F.col("n")).alias("smaller"))
        earlier = F.sum("n").over(Window.partitionBy("digit").orderBy("block")) - F.col("n")
        starts = counts.select("block", "digit", earlier.alias("earlier")).join(F.broadcast(smaller), "digit").select(
            "block", "digit", (F.col("earlier") + F.col("smaller")).alias("start"))
        rows = checkpointed(rows.select("*", block, digit).groupBy("block").cogroup(starts.groupBy("block"))
                            .applyInArrow(_place, schema))
    return rows.select("row.*", "position")


def _place(block: pa.Table, starts: pa.Table) -> pa.Table:
    """Destinations of one block's rows: the start of their digit plus the rows of that digit before them."""
    block = block.take(pa.array(np.argsort(block["position"].to_numpy())))
    digit = block["digit"].to_numpy().astype(np.uint16)
    first = np.zeros(1 << DIGIT_BITS, dtype=np.int64)
    first[starts["digit"].to_numpy()] = starts["start"].to_numpy()
    order = np.argsort(digit, kind="stable")
    sizes = np.bincount(digit, minlength=1 << DIGIT_BITS)
    before = np.empty(len(digit), dtype=np.int64)
    before[order] = np.arange(len(digit)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return block.drop_columns(["block", "digit", "position"]).append_column("position", pa.array(first[digit] + before))


def resample(
    docs: DataFrame, target: DataFrame, percent: int, seed: int, id: str = "doc_id", text: str = "text",
    longest: int = 1, buckets: int = 10_000, least_words: int = 20,
) -> DataFrame:
    """(id, n_features, weight, score, rank) for every document, the drawn ones ranked from 1.

    ``percent`` of the documents with at least ``least_words`` words are drawn. ``rank`` is null for
    the others. Weights and scores are in thousandths; a document without features weighs 0. A null
    text has no words; a null id draws its noise as the word None and is ranked last among equals.
    Rows with one id are documents of their own. The same input gives the same draw. Features are
    written to the shared folder once and read twice.
    """
    folder = f"{shared_folder(docs.sparkSession).rstrip('/')}/features-{uuid.uuid4().hex}"
    with_features(docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")), "text", longest, buckets).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    wanted = with_features(target.select(F.col(text).alias("text")), "text", longest, buckets)
    gain = gains(bucket_counts(rows, buckets), bucket_counts(wanted, buckets))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = batch.column(0).to_pylist()
            found = [np.frombuffer(f, dtype="<u4") for f in batch.column(1).to_pylist()]
            weights = [int(gain[f].sum()) // len(f) if len(f) else 0 for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([len(f) for f in found], pa.int64()), pa.array(weights, pa.int64()),
                 pa.array([w + noise(seed, i) for w, i in zip(weights, ids)], pa.int64())],
                ["id", "n_words", "n_features", "weight", "score"])

    scored = checkpointed(rows.select("id", "features", "n_words").mapInArrow(
        score, "id long, n_words long, n_features long, weight long, score long"))
    eligible = F.col("n_words") >= least_words
    drawn = scored.where(eligible).count() * percent // 100
    place = F.col("position") + 1
    ranked = radix_sorted(scored.where(eligible), -F.col("score"), F.coalesce("id", F.lit(2**63 - 1)))
    columns = ["id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(place <= drawn, place).alias("rank")).unionByName(
        scored.where(~eligible).select(*columns, F.lit(None).cast("long").alias("rank"))).withColumnRenamed("id", id)
