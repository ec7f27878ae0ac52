"""Mix sources to target weights by balanced (cube) sampling.

Every source gets a target number of words. A document's expected number of
copies is its source's target over its source's size; whole copies are taken at
once and the fractional rest is an inclusion probability. The cube method
moves these probabilities, three documents at a time, along the direction that
changes neither the number of documents nor of words, until one of them is 0 or
1. Groups of bounded size do this side by side; the few documents each leaves
open meet in the next pass, until only two for a source remain to be drawn.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrec.llm.common import checkpointed, spread

GROUP_ROWS = 4_000
#: Tables with one row for each source are sent to all tasks up to this many sources.
SENT_SOURCES = 100_000


def source_targets(sizes: pd.DataFrame, weights: list[float], share: float, most_copies: float) -> pd.DataFrame:
    """Adds ``target`` to one row for each source (``source``, ``source_size``), in source order, null last.

    ``weights`` repeat over the sources and share out ``share`` times all sizes. A target stops at
    ``most_copies`` times its source's size; the excess goes to the others by weight.
    """
    sizes = sizes.sort_values("source", key=lambda s: s.map(lambda v: (v is None, (v or "").encode())), ignore_index=True)
    weight = np.resize(np.array(weights, dtype=float), len(sizes))
    most = most_copies * sizes["source_size"].to_numpy(dtype=float)
    left, target, open_ = share * sizes["source_size"].sum(), np.zeros(len(sizes)), np.ones(len(sizes), dtype=bool)
    while open_.any():
        target[open_] = left * weight[open_] / weight[open_].sum()
        full = open_ & (target > most)
        if not full.any():
            break
        target[full] = most[full]
        left -= most[full].sum()
        open_ &= ~full
    return sizes.assign(source_no=range(len(sizes)), target=target)


def fly(rest: list[float], size: list[int], rng: np.random.Generator, land: bool) -> list[float]:
    """Move inclusion probabilities to 0 or 1, keeping their sum and the expected size.

    At most two stay open. With ``land`` these are settled too: first keeping the size, then by chance.
    """
    def move(units: list[int], way: list[float]) -> list[int]:
        up = min((1 - rest[i]) / w if w > 0 else rest[i] / -w for i, w in zip(units, way) if w)
        down = min(rest[i] / w if w > 0 else (1 - rest[i]) / -w for i, w in zip(units, way) if w)
        step = up if rng.random() * (up + down) < down else -down
        for i, w in zip(units, way):
            value = rest[i] + step * w
            rest[i] = 0.0 if value < 1e-9 else 1.0 if value > 1 - 1e-9 else value
        return [i for i in units if 0 < rest[i] < 1]

    open_ = []
    for i in range(len(rest)):
        if 0 < rest[i] < 1:
            open_.append(i)
        if len(open_) == 3:
            a, b, c = (size[j] for j in open_)
            open_ = move(open_, [c - b, a - c, b - a] if not a == b == c else [1, -1, 0])
    if land and len(open_) == 2:
        a, b = (size[j] for j in open_)
        open_ = move(open_, [b, -a] if a and b else [1, 0] if b else [0, 1])
        if len(open_) == 2:
            open_ = move(open_, [1, 0])
    if land and open_:
        rest[open_[0]] = float(rng.random() < rest[open_[0]])
    return rest


def _settle(seed: int, level: int, last: bool):
    """Flies one group of a source's documents, in an order that depends on their ids alone."""
    def run(key: tuple, units: pd.DataFrame) -> pd.DataFrame:
        units = units.sort_values(["order", "id"], ignore_index=True)
        rng = np.random.default_rng([seed, level, int(key[0]), int(key[1])])
        return units.assign(rest=fly(units["rest"].tolist(), units["size"].tolist(), rng, last))

    return run


def mix(
    docs: DataFrame, weights: list[float], share: float, most_copies: float = 2.0, seed: int = 42,
    id: str = "doc_id", source: str = "source", text: str = "text",
) -> DataFrame:
    """(id, source, size, source_size, target, copies) for every document.

    ``size`` is its number of words, 0 for a null text; ``copies`` how often the mix takes it.
    Rows with the same id and source are one document. A null source is a source of its own.
    The table of sources, one row each, passes through the driver. The same input gives the same mix.
    """
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    units = checkpointed(docs.select(F.col(id).alias("id"), F.col(source).alias("source"), words.alias("size"))
                         .groupBy("id", "source").agg(F.sum("size").alias("size")))
    spark = docs.sparkSession
    totals = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("units")).toPandas()
    targets = source_targets(totals.astype({"source": object}).where(totals.notna(), None), weights, share, most_copies)
    table = spark.createDataFrame(
        [(r.source, int(r.source_no), int(r.source_size), float(r.target)) for r in targets.itertuples()],
        "of string, source_no int, source_size long, target double")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    small = F.broadcast if len(targets) <= SENT_SOURCES else lambda rows: rows
    rows = (units.join(small(table), F.col("source").cast("string").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("copies", F.floor(expected + 1e-12).cast("int"))
            .withColumn("rest", F.greatest(F.lit(0.0), expected - F.col("copies"))))
    in_source = {int(r.source_no): int(r.units) for r in targets.itertuples()}
    done, level = None, 0
    while rows is not None:
        groups = {no: max(1, math.ceil(n / GROUP_ROWS)) for no, n in in_source.items()}
        last = all(n == 1 for n in groups.values())
        counts = spark.createDataFrame(list(groups.items()) or [(0, 1)], "source_no int, groups int")

        grouped = rows.join(small(counts), "source_no").withColumn("order", F.xxhash64("id", F.lit(seed + level)))
        grouped = grouped.withColumn("group", F.pmod("order", "groups").cast("int")).drop("groups")
        # Dealt by source and group, so that a large source's groups lie in many tasks.
        settled = checkpointed(spread(grouped, "source_no", "group").groupBy("source_no", "group").applyInPandas(_settle(seed, level, last), grouped.schema).drop("order", "group"))
        part = settled if last else settled.where("rest in (0, 1)")
        done = part if done is None else done.unionByName(part)
        rows = None if last else settled.where("rest not in (0, 1)")
        if rows is not None:
            in_source = {r["source_no"]: r["count"] for r in rows.groupBy("source_no").count().collect()}
        level += 1
    return done.select(F.col("id").alias(id), F.col("source").alias(source), "size", "source_size", "target",
                       (F.col("copies") + F.col("rest").cast("int")).alias("copies"))


def mixed_documents(docs: DataFrame, weights: list[float], share: float, **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them."""
    id, source = options.get("id", "doc_id"), options.get("source", "source")
    taken = mix(docs, weights, share, **options).where("copies > 0").select(
        F.col(id).alias("taken_id"), F.col(source).alias("taken_source"), F.sequence(F.lit(1), "copies").alias("taken_copies"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return rows.join(taken, F.col(f"row.{id}").eqNullSafe(F.col("taken_id")) & F.col(f"row.{source}").eqNullSafe(F.col("taken_source"))) \
        .select("row", F.explode("taken_copies")).select("row.*")
