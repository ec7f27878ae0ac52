"""Block-wise best-n unseen scoring against numpy brute force, with a user
who has seen almost the whole catalogue and users without history."""

import random

import numpy as np
import pandas as pd
import pytest

from reviewrec.operators.blockscore import ITEM_BLOCK, USER_BLOCK, FactorSearch, _best_unseen, _blocks, top_unseen, top_unseen_by
from reviewrec.plans.workspace import shared_folder


@pytest.mark.parametrize("sizes", [{"user_block": 3, "item_block": 3}, {"item_block": 17, "tile": 4}, {}])
def test_best_unseen_matches_brute_force(spark, sizes):
    rng = random.Random(5)
    n_users, n_items, rank = 9, 40, 4
    uf = {u: [rng.random() for _ in range(rank)] for u in range(n_users)}
    itf = {i: [rng.random() for _ in range(rank)] for i in range(n_items)}
    itf[7] = list(itf[3])  # two items with equal scores for everyone: ties break by item id
    seen = {0: set(range(n_items)) - {5, 17, 33, 38}, 1: set(), 2: {3, 7}}
    for u in range(3, n_users):
        seen[u] = set(rng.sample(range(n_items), 6))
    wants = {0: 10, 1: 5, 2: 3, 3: 40, 4: 1, 5: 0}
    users_df = spark.createDataFrame([(u, v) for u, v in uf.items()], "id int, features array<float>")
    items_df = spark.createDataFrame([(i, v) for i, v in itf.items()], "id int, features array<float>")
    wants_df = spark.createDataFrame(list(wants.items()), "user_idx int, n int")
    seen_df = spark.createDataFrame([(u, i) for u, s in seen.items() for i in s], "user_idx int, item_idx int")
    got = {}
    for r in top_unseen(users_df, items_df, wants_df, seen_df, **sizes).collect():
        got.setdefault(r.user_idx, []).append((-r.raw_prediction, r.item_idx))
    for u, n in wants.items():
        u_vec = np.array(uf[u], dtype=np.float32)
        scored = sorted((-float(u_vec @ np.array(itf[i], dtype=np.float32)), i) for i in itf if i not in seen[u])
        best = sorted(got.get(u, []))[:n]
        assert [i for _, i in best] == [i for _, i in scored[:n]]
        assert all(abs(a - b) < 1e-5 for (a, _), (b, _) in zip(best, scored))
        assert not {i for _, i in got.get(u, [])} & seen[u]
    assert 5 not in got


def test_copies_stay_few_for_a_million_products():
    for users in (4_000, 10**6, 10**9):
        user_blocks, item_blocks = _blocks(users, 10**6, USER_BLOCK, ITEM_BLOCK, parallelism=4_000)
        assert item_blocks == 8 and user_blocks <= max(1_000, users / USER_BLOCK + 1)


def five_grades(users, items):
    """Scores 0 to 4, many of them equal."""
    return np.array([[(u * 7 + i * 3) % 5 for i in items["item_idx"]] for u in users["user_idx"]], dtype=float)


def test_later_products_are_not_read_once_all_users_have_their_best(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def counted(rows):
        rows_read.add(len(rows))
        return rows

    def all_best(users, items):
        return np.full((len(users), len(items)), 1.0)

    users, items = spark.range(3).selectExpr("int(id) user_idx"), spark.range(40_000).selectExpr("int(id) item_idx")
    wants, seen = users.selectExpr("user_idx", "2 n"), spark.createDataFrame([(0, 0)], "user_idx int, item_idx int")
    found = top_unseen_by(users, items, wants, seen, all_best, counted, highest=1.0, tile=16).collect()
    assert sorted((r.user_idx, r.item_idx) for r in found) == [(0, 1), (0, 2), (1, 0), (1, 1), (2, 0), (2, 1)]
    assert rows_read.value < 10_000


@pytest.mark.parametrize("item_block", [11, 1_000])
def test_known_highest_score_gives_the_same_items(spark, item_block):
    shared_folder(spark)
    wants, seen = {0: 3, 1: 40, 2: 0, 3: 9, 4: 70}, {(0, 1), (0, 2), (3, 0), (3, 30), (4, 5)}
    users = spark.createDataFrame([(u,) for u in range(6)], "user_idx int")
    items = spark.createDataFrame([(i,) for i in range(60)], "item_idx int")
    found = top_unseen_by(users, items, spark.createDataFrame(list(wants.items()), "user_idx int, n int"),
                          spark.createDataFrame(sorted(seen), "user_idx int, item_idx int"), five_grades, highest=4.0, item_block=item_block, tile=4)
    got = [tuple(r) for r in found.collect()]
    for u, n in wants.items():
        want = sorted((-((u * 7 + i * 3) % 5), i) for i in range(60) if (u, i) not in seen)[:n]
        assert sorted((-s, i) for v, i, s in got if v == u)[:n] == want


def test_users_with_all_highest_scores_are_not_scored_again():
    scored = []

    def score(users, items):
        scored.append(len(users) * len(items))
        return five_grades(users, items)

    left = pd.DataFrame({"kind": "u", "user_idx": range(20), "item_idx": None, "n": 2})
    right = pd.DataFrame({"item_idx": range(2_000)})
    best = _best_unseen(left, right, score, lambda rows: rows, tile=10, highest=4.0)
    assert len(best) == 40 and set(best["raw_prediction"]) == {4.0} and sum(scored) < 20 * 100


@pytest.mark.parametrize("signed", [False, True])
def test_factor_search_scores_few_products_and_finds_the_best(signed):
    rng = np.random.default_rng(3)
    users, items = (rng.gamma(2, size=(size, 5)).astype(np.float32) - 2 * signed for size in (300, 6_000))
    items[3_000:] = items[:3_000]  # Equal scores go to the lower id.
    n = np.sort(rng.integers(1, 12, len(users)))
    n[-1] = 5_000
    scores = sum(users[:, k, None] * items[None, :, k] for k in range(5))
    order = np.argsort(-scores, axis=1, kind="stable")
    row, col = np.repeat(np.arange(300), 4), order[:, :8:2].ravel()  # Everybody has seen some of their best.
    search = FactorSearch(users, items)
    found_row, found_col, score = search.best_unseen(users, n, row, col, tile=512)
    for u in range(len(users) - 1):
        want = [i for i in order[u, :40] if i not in order[u, :8:2]][:n[u]]
        assert found_col[found_row == u].tolist() == want
        assert np.array_equal(score[found_row == u], scores[u, want])
    assert (found_row == 299).sum() == 5_000
    assert search.reach(users, np.sort(scores, axis=1)[:, -20]).mean() < 0.4


def test_factor_search_with_equal_products_only():
    users, items = np.ones((40, 3), np.float32), np.ones((60_000, 3), np.float32)
    row, col, _ = FactorSearch(users, items).best_unseen(users, np.full(40, 2), np.arange(40), np.zeros(40, int), tile=512)
    assert row.tolist() == np.repeat(np.arange(40), 2).tolist() and col.tolist() == [1, 2] * 40
