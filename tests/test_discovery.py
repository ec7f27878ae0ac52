"""Relations between products, users and reviews over time, against direct computations on made-up reviews."""

import datetime as dt
import itertools
import math
import random
import re
from pathlib import Path

import numpy as np
import pytest

from reviewrec.operators import  drift, sequences
from reviewrec.operators.prepare import REVIEW_COLUMNS
from reviewrec.sources.schemas import REVIEW_SCHEMA

START = dt.datetime(2024, 1, 1)


def reviews(seed, n=400, users=12, products=9):
    """Made-up records: reviews sent again with changes, exact copies, invalid rows and equal times."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        if rows and rng.random() < 0.3:
            row = dict(rng.choice(rows))
            if rng.random() < 0.7:
                row["ingested_at"] += dt.timedelta(hours=rng.randrange(1, 2_000))
                row["rating"], row["parent_asin"] = rng.choice([1.0, 5.0, None]), rng.choice([row["parent_asin"], f"p{rng.randrange(products)}"])
        else:
            at = START + dt.timedelta(hours=12 * rng.randrange(400))
            row = dict.fromkeys(REVIEW_COLUMNS) | {
                "review_id": len(rows), "user_id": rng.choice([f"u{rng.randrange(users)}", "busy", None]), "text": "text", "reviewed_at": at,
                "parent_asin": rng.choice([f"p{rng.randrange(products)}", "p0"]), "rating": float(rng.randrange(6)),
                "ingested_at": at + dt.timedelta(hours=rng.choice([0, 12, 500]))}
        if not any(r["review_id"] == row["review_id"] and r["ingested_at"] == row["ingested_at"] and r != row for r in rows):
            rows.append(row)
    return rows


def table_of(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in REVIEW_COLUMNS) for r in rows], REVIEW_SCHEMA)


def usable(row):
    return None not in (row["user_id"], row["parent_asin"], row["rating"], row["text"])


def known_at(rows, time):
    latest = {}
    for r in rows:
        if r["ingested_at"] <= time and (r["review_id"] not in latest or latest[r["review_id"]]["ingested_at"] < r["ingested_at"]):
            latest[r["review_id"]] = r
    return [r for r in latest.values() if usable(r)]


def test_sequences_match_all_orders(spark):
    rng = random.Random(12)
    rows = [(f"u{rng.randrange(14)}", f"p{rng.randrange(7)}", START + dt.timedelta(days=rng.randrange(6))) for _ in range(110)]
    rows += [(f"v{u}", f"p{i}", START + dt.timedelta(days=i % 3)) for u in range(3) for i in range(5)]
    rows += [("busy", f"p{i}", START + dt.timedelta(days=i)) for i in range(7)] + [("busy", f"rare{i}", START) for i in range(50)]
    first = {}
    for user, product, at in sorted(rows, key=lambda r: r[2]):
        first.setdefault(user, {}).setdefault(product, at)

    def support(order):
        return sum(all(p in f for p in order) and all(f[a] < f[b] for a, b in itertools.pairwise(order)) for f in first.values())

    every = {o: support(o) for n in range(1, 6) for o in itertools.permutations([f"p{i}" for i in range(7)], n)}
    want = {o: (n, n / every[o[:-1]]) for o, n in every.items() if len(o) > 1 and n >= 4}
    table = spark.createDataFrame(rows, "user_id string, parent_asin string, reviewed_at timestamp")
    got = {tuple(r[0]): (r[1], r[2]) for r in sequences.review_sequences(table, least_users=4).collect()}
    assert got == want and max(map(len, want)) > 2
    assert sequences.review_sequences(table, least_users=4, least_share=0.9).count() == sum(n >= math.ceil(0.9 * len(first)) for n, _ in want.values())
    assert sequences.review_sequences(table.limit(0)).count() == 0


def test_area_under_roc_counts_all_pairs(spark):
    rng = random.Random(13)
    rows = [(rng.choice("ab"), rng.choice([0.0, 1.0, 0.5, 1e-15, rng.random()]), rng.random() < 0.6) for _ in range(300)] + [("one", 0.3, True)] * 2
    got = {r["g"]: r for r in drift.area_under_roc_by(spark.createDataFrame(rows, "g string, score double, up boolean"), "g", "score", "up").collect()}
    for group in ("a", "b"):
        up, down = ([s for g, s, u in rows if g == group and u == side] for side in (True, False))
        area = sum((p > q) + (p == q) / 2 for p in up for q in down) / len(up) / len(down)
        assert abs(got[group]["auc"] - area) < 1e-12 and (got[group]["n"], got[group]["positives"]) == (len(up + down), len(up))
        assert abs(got[group]["avg_score"] - sum(up + down) / len(up + down)) < 1e-12
    assert tuple(got["one"]) == ("one", 2, 2, 0.3, None)
