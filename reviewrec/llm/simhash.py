"""Near-duplicate texts by SimHash fingerprints and ball hashing.

A text's fingerprint has a bit set where more than half of its word shingles'
64-bit hashes have it set. Two texts are linked when their fingerprints differ
in at most ``max_bits`` bits. To find such pairs without comparing all, every
distinct fingerprint emits all variants within half that distance: two linked
fingerprints always meet in a variant. All that meet there are close to the
one with the smallest id, so one verified link each keeps the group connected
and no pairs are listed.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewrec.llm.common import checkpointed, spread, with_columns_from_arrow
from reviewrec.llm.components import connected_components

HASH_SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: str, shingle_words: int) -> int:
    """The 64-bit fingerprint of one text, as a signed integer.

    ASCII capitals are lower-cased and words are cut at ASCII white space. A text with fewer
    words than a shingle has one shingle, all its words; a text without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    n = max(1, len(words) - shingle_words + 1)
    set_bits = np.zeros(64, dtype=np.int64)
    for start in range(0, n, _BLOCK):
        part = words[start:min(n, start + _BLOCK) + shingle_words - 1]
        shingles = map(join, zip(*[part[i:] for i in range(shingle_words)])) if len(part) >= shingle_words else [join(part)]
        hashes = np.array([digest(s, HASH_SEED) for s in shingles], dtype="<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int, text: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint`` (long); a null text counts as empty."""
    def run(columns: dict[str, pa.Array]) -> dict:
        return {"fingerprint": [fingerprint(t.as_py() or "", shingle_words) for t in columns["text"]]}

    return with_columns_from_arrow(docs, {"text": text}, run, T.StructType().add("fingerprint", T.LongType()))


def _variants(bits: int) -> list[int]:
    """Signed masks that flip at most ``bits`` of 64 bits."""
    masks = [sum(1 << i for i in chosen) for n in range(bits + 1) for chosen in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(id, other): links that connect all fingerprints within ``max_bits`` bits of each other.

    ``prints`` holds distinct ``fingerprint`` values with an ``id`` each. Every fingerprint
    links to the smallest id it meets, not to all it is close to.
    """
    near, far = max_bits // 2, (max_bits + 1) // 2
    balls = prints.select("id", "fingerprint", F.explode(F.array(*[
        F.struct(F.col("fingerprint").bitwiseXOR(F.lit(m)).alias("variant"), F.lit(bin(m & (2**64 - 1)).count("1") <= near).alias("near"))
        for m in _variants(far)
    ])).alias("v")).select("id", "fingerprint", "v.variant", *(["v.near"] if far > near else []))
    # Fingerprints in the inner ball of a variant are close to all others that meet there.
    inner: Column = F.struct("id", "fingerprint")
    met = balls.groupBy("variant").agg(
        F.min(F.when(F.col("near"), inner) if far > near else inner).alias("centre"), F.count("*").alias("n"),
    ).where("n > 1 and centre is not null").select("variant", "centre")
    return (
        balls.join(met, "variant")
        .where(F.col("id") != F.col("centre.id"))
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("centre.fingerprint"))) <= max_bits)
        .select("id", F.col("centre.id").alias("other")).distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_bits: int, id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over fingerprints that differ in at most
    ``max_bits`` bits, a row's own included. Texts without words share fingerprint 0 and are
    linked like any others. Rows with a null id form groups too, but never name one.
    """
    rows = with_fingerprints(docs.select(F.col(id).alias("id"), F.col(text).alias("text")), shingle_words).drop("text")
    rows = checkpointed(rows)
    distinct = rows.groupBy("fingerprint").agg(F.min("id").alias("id")).where("id is not null")
    prints = checkpointed(spread(distinct, "fingerprint"))
    groups = connected_components(near_fingerprint_links(prints, max_bits), "id", "other")
    labelled = prints.join(groups, prints["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return rows.join(labelled, "fingerprint", "left").select(F.col("id").alias(id), "fingerprint", "component_id")


def hex_fingerprint(fingerprint: str | Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int, max_bits: int, id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its near-duplicate group; rows without an id stay.

    Rows that repeat a kept id all stay: they are one document.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits, id, text)
    dropped = groups.where(F.col(id) != F.col("component_id")).select(F.col(id).alias("dropped_id")).distinct()
    return docs.join(dropped, docs[id] == dropped["dropped_id"], "left_anti")
