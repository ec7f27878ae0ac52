"""Exact top-n unseen items per user, scored block by block.

Users and items are cut into blocks. Each (user block, item block) pair meets
in one task, together with the seen (user, item) pairs that fall in it. Blocks
are large, so that even with a million items a user's row is copied to a few
tasks only; the task scores them in small tiles (for factor models, only the
items that ``FactorSearch`` leaves), masks the seen pairs and keeps each user's
best ``n`` items from tile to tile. A user
therefore sends at most ``n`` rows per item block to the final ranking,
however many items they have already seen, and no task holds more than one
tile's scores. Ties are broken by item id, which follows product key
order, so the result is the exact order (score descending, key ascending).
"""

from __future__ import annotations

import math
import sys
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The block function runs in Python workers, which may not have this package
# on their path (an application can import it from any folder). Shipping the
# module's functions by value leaves workers needing only numpy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tasks of one scoring pass; each takes several block pairs when there are more.
MOST_TASKS = 10_000
# Most users and items that meet in one task, and the side of the tiles it scores them in.
USER_BLOCK, ITEM_BLOCK, TILE = 65_536, 131_072, 2_048
# Items in the first range that users are scored on where the highest score is known. Later ranges are larger.
FIRST_RANGE = 8_192
# Most items in a box of similar ones, the share of a score that rounding can change, and the scores held before they are ranked.
BOX, ROUNDING, MOST_HELD = 32, np.float32(1e-5), 1_000_000

_OUT = "user_idx int, item_idx int, raw_prediction double"


def factor_matrix(rows: pd.DataFrame) -> np.ndarray:
    """The factors of a block of users or items, one row each."""
    return np.stack(rows["features"].to_numpy()).astype(np.float32)


class DotScores:
    """Factor dot products (float32, as MLlib computes them) of a tile of users and a tile of items.

    Every tile's scores lie where the last one's lay, as fresh memory costs more time than the product.
    """

    def __init__(self):
        self._space = np.empty((0, 0), dtype=np.float32)

    def __call__(self, users: np.ndarray, items: np.ndarray) -> np.ndarray:
        if len(users) > self._space.shape[0] or len(items) > self._space.shape[1]:
            self._space = np.empty(np.maximum(self._space.shape, (len(users), len(items))), dtype=np.float32)
        return np.matmul(users, items.T, out=self._space[:len(users), :len(items)])


def _best_unseen(left: pd.DataFrame, right: pd.DataFrame, score_block, read, tile: int, highest: float) -> pd.DataFrame:
    users = left[(left["kind"] == "u") & (left["n"] > 0)].sort_values("n", kind="stable")
    right = right.sort_values("item_idx", kind="stable")
    if users.empty or right.empty:
        return pd.DataFrame({"user_idx": [], "item_idx": [], "raw_prediction": []})
    seen = left[left["kind"] == "s"]
    uid, iid = pd.Index(users["user_idx"]), pd.Index(right["item_idx"])
    rows, cols = uid.get_indexer(seen["user_idx"]), iid.get_indexer(seen["item_idx"])
    hit = (rows >= 0) & (cols >= 0)
    rows, cols = rows[hit], cols[hit]
    n, of_users, of_items = users["n"].to_numpy().astype(np.int64), read(users), read(right)
    search = FactorSearch(of_users, of_items) if isinstance(score_block, DotScores) and len(right) > tile else None
    found = []
    for at in range(0, len(users), tile):
        here = (rows >= at) & (rows < at + tile)
        some, wanted, seen_row, seen_col = of_users[at:at + tile], n[at:at + tile], rows[here] - at, cols[here]
        if search:
            row, col, score = search.best_unseen(some, wanted, seen_row, seen_col, tile)
        else:
            row, col, score = _best_of_tiles(some, wanted, of_items, seen_row, seen_col, score_block, tile, highest)
        found.append(pd.DataFrame({
            "user_idx": uid.to_numpy()[row + at].astype(np.int32), "item_idx": iid.to_numpy()[col].astype(np.int32), "raw_prediction": score}))
    return pd.concat(found)


def _best_of_tiles(users, n: np.ndarray, items, seen_row, seen_col, score_block, tile: int, highest: float):
    """Places and scores of the best unseen items of one tile of users, items taken tile by tile in id order."""
    row, col, score = (np.empty(0, dtype=t) for t in (np.int64, np.int64, np.float64))
    least = np.full(len(n), -np.inf)  # A later item must beat a user's n-th best so far: on a tie the lower id stays.
    for at in range(0, len(items), tile):
        left = np.flatnonzero(least < highest)
        if not len(left):
            break
        block = score_block(users if len(left) == len(n) else users.take(left, axis=0), items[at:at + tile])
        here = (seen_col >= at) & (seen_col < at + tile)
        place = np.full(len(n), -1)
        place[left] = np.arange(len(left))
        r, c = place[seen_row[here]], seen_col[here] - at
        block[r[r >= 0], c[r >= 0]] = -np.inf
        better = block > least[left].astype(block.dtype)[:, None]
        if np.count_nonzero(better) > 4 * n[left].sum():
            # The first tiles hold many such items: only each user's best of them can stay.
            most = min(int(n[left].max()), block.shape[1])
            better &= block >= np.partition(block, block.shape[1] - most, axis=1)[:, block.shape[1] - most, None]
        r, c = np.divmod(np.flatnonzero(better), block.shape[1])
        if not len(r):
            continue
        row, col, score = np.concatenate([row, left[r]]), np.concatenate([col, c + at]), np.concatenate([score, block[r, c]])
        row, col, score, place = _first_of_rows(row, col, score, n)
        last = place == n[row] - 1
        least[row[last]] = score[last]
    return row, col, score


def _first_of_rows(row: np.ndarray, col: np.ndarray, score: np.ndarray, n: np.ndarray):
    """Each user's best ``n`` of these scores, ties by item id, and their places from 0."""
    order = np.lexsort((col, -score, row))
    row, col, score = row[order], col[order], score[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    keep = place < n[row]
    return row[keep], col[keep], score[keep], place[keep]


def _boxes(items: np.ndarray, size: int) -> list[np.ndarray]:
    """Places of the items in groups of up to ``size`` with similar factors, halved where they differ most."""
    parts, boxes = [np.arange(len(items))], []
    while parts:
        part = parts.pop()
        if len(part) <= size:
            boxes.append(part)
            continue
        factor = np.ptp(items[part], axis=0).argmax()
        parts += np.split(part[np.argpartition(items[part, factor], len(part) // 2)], [len(part) // 2])
    return boxes


class FactorSearch:
    """Best unseen items of users by factor dot products, without scoring every item for every user.

    The best items of some users are scored for all users first, which gives each a score to beat. The other
    items lie in boxes of similar factors. No item scores higher than the largest factors of its box would, so a
    user is scored only on the boxes that can hold a better item. The result is that of scoring them all.
    """

    def __init__(self, users: np.ndarray, items: np.ndarray, some: int = 64, best: int = 32):
        self.items = items
        asked = users[np.linspace(0, len(users) - 1, min(some, len(users))).astype(int)]
        best = min(best, len(items))
        self.first = np.unique(np.argpartition(asked @ items.T, len(items) - best, axis=1)[:, -best:])
        self.place = np.full(len(items), -1)
        self.place[self.first] = np.arange(len(self.first))
        rest = np.flatnonzero(self.place < 0)
        self.boxes = [rest[box] for box in _boxes(items[rest], BOX)] if len(rest) else []
        self.in_boxes = [items[box] for box in self.boxes]
        if self.boxes:
            self.limits = np.hstack([np.stack([end(of, axis=0) for of in self.in_boxes]) for end in (np.max, np.min)])
        self.largest = np.abs(items).max(axis=0)

    def best_unseen(self, users: np.ndarray, n: np.ndarray, seen_row: np.ndarray, seen_col: np.ndarray, tile: int):
        """Places and scores of the best unseen items, as ``_best_of_tiles`` returns them."""
        scores, place = users @ self.items[self.first].T, self.place[seen_col]
        scores[seen_row[place >= 0], place[place >= 0]] = -np.inf
        least, kth = np.full(len(n), np.inf, dtype=np.float32), len(self.first) - n
        enough = np.flatnonzero(kth >= 0)
        if len(enough):
            least[enough] = np.partition(scores[enough], np.unique(kth[enough]), axis=1)[np.arange(len(enough)), kth[enough]]
        few = np.flatnonzero(np.isinf(least))  # Users who want more items than they have unseen first ones.
        # A product's last digits depend on the matrix it is computed in.
        least -= ROUNDING * (np.abs(users) @ self.largest)
        least[few] = np.inf
        row, col = np.nonzero(scores >= least[:, None])
        found = [(row, self.first[col])]
        if len(few):
            at = np.full(len(n), -1)
            at[few] = np.arange(len(few))
            of_few = at[seen_row] >= 0
            row, col, _ = _best_of_tiles(users[few], n[few], self.items, at[seen_row[of_few]], seen_col[of_few], DotScores(), tile, math.inf)
            found.append((few[row], col))
        seen, held, most = seen_row * len(self.items) + seen_col, 0, max(4 * int(n.sum()), MOST_HELD)
        for row, col in self._in_boxes(users, least) if self.boxes else ():
            found.append((row, col))
            held += len(row)
            if held > most:  # Many equal scores: keep only what can stay.
                found, held = [self._first(users, n, found, seen)[:2]], 0
        return self._first(users, n, found, seen)

    def reach(self, users: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Boxes x users: whether an item of the box could score at least ``least``."""
        return self.limits @ np.hstack([np.maximum(users, 0), np.minimum(users, 0)]).T >= least

    def _in_boxes(self, users: np.ndarray, least: np.ndarray):
        """Users and items from the boxes that score at least ``least``, box by box."""
        reach = self.reach(users, least)
        for box in np.flatnonzero(reach.any(axis=1)):
            who = np.flatnonzero(reach[box])
            row, col = np.nonzero(users[who] @ self.in_boxes[box].T >= least[who, None])
            if len(row):
                yield who[row], self.boxes[box][col]

    def _first(self, users: np.ndarray, n: np.ndarray, found: list, seen: np.ndarray):
        row, col = map(np.concatenate, zip(*found))
        new = ~np.isin(row * len(self.items) + col, seen)
        row, col = row[new], col[new]
        # Added up in one order, so that items with equal factors have equal scores.
        score = sum(users[row, k] * self.items[col, k] for k in range(users.shape[1]))
        return _first_of_rows(row, col, score, n)[:3]


def _blocks(users: int, items: int, user_block: int, item_block: int, parallelism: int) -> tuple[int, int]:
    """How many user and item blocks to cut: as few as their sizes allow, but enough users' blocks to keep all cores busy.

    Blocks fall to tasks by hash, so some tasks get several. With few items, which are cheap to copy, blocks are
    smaller, and such tasks matter less.
    """
    item_blocks = math.ceil(items / item_block)
    each = 8 if items <= 4 * FIRST_RANGE else 2
    busy = min(math.ceil(each * parallelism / item_blocks), math.ceil(users / 256))
    return max(math.ceil(users / user_block), busy), item_blocks


def top_unseen_by(
    users: DataFrame, items: DataFrame, wants: DataFrame, seen: DataFrame, score_block, read=lambda rows: rows,
    highest: float = math.inf, user_block: int = USER_BLOCK, item_block: int = ITEM_BLOCK, tile: int = TILE,
) -> DataFrame:
    """(user_idx, item_idx, raw_prediction): each wanted user's best ``n`` unseen items.

    ``users``: user_idx plus whatever ``score_block`` reads for a user;
    ``items``: item_idx plus whatever it reads for an item; ``wants``:
    (user_idx, n); ``seen``: (user_idx, item_idx). ``score_block(users,
    items)`` gets one tile of each (items in id order) and returns the users x
    items score matrix. It gets them as pandas frames or as what ``read`` makes of
    a block's frame. Each user's row is copied once for
    every ``item_block`` items and each item's once for every ``user_block`` users;
    with fewer users than fill the cluster, their blocks are smaller.

    ``highest`` is the highest score there can be, if it is known. No later item can then displace
    a user's ``n`` items with that score, so items are taken range by range of their ids, and users drop out
    as soon as they have theirs. Ranges grow, as most users need few items and the last ones many.
    """
    sizes = {"user_block": user_block, "item_block": item_block, "tile": tile}
    if highest == math.inf:
        return _scored_blocks(users, items, wants, seen, score_block, read, highest, **sizes)
    end = items.agg(F.max("item_idx")).first()[0]
    found = wants.sparkSession.createDataFrame([], _OUT)
    seen = seen.checkpoint()  # Every range reads it.
    start, width = 0, min(FIRST_RANGE, item_block)
    while end is not None and start <= end:
        part = items.where(F.col("item_idx").between(start, start + width - 1))
        best = _scored_blocks(users, part, wants, seen, score_block, read, highest, **sizes)
        if start + width > end:
            return found.unionByName(best)
        best = best.checkpoint()
        found = found.unionByName(best)
        full = best.where(F.col("raw_prediction") >= highest).groupBy("user_idx").agg(F.count("*").alias("_full"))
        still = (F.col("n") - F.coalesce("_full", F.lit(0))).cast("int").alias("n")
        wants = wants.join(full, "user_idx", "left").select("user_idx", still).where("n > 0").checkpoint()
        if wants.isEmpty():
            break
        start, width = start + width, min(4 * width, item_block)
    return found


def _scored_blocks(
    users: DataFrame, items: DataFrame, wants: DataFrame, seen: DataFrame, score_block, read, highest: float,
    user_block: int, item_block: int, tile: int,
) -> DataFrame:
    users = users.join(wants, "user_idx")
    n_users, n_items = users.count(), items.count()
    if n_users == 0 or n_items == 0:
        return wants.sparkSession.createDataFrame([], _OUT)
    ub, ib = _blocks(n_users, n_items, user_block, item_block, wants.sparkSession.sparkContext.defaultParallelism)

    def ublock(c):
        return F.pmod(F.col(c), F.lit(ub)).cast("int")

    def iblock(c):
        return F.pmod(F.col(c), F.lit(ib)).cast("int")

    payload = [f for f in users.schema.fields if f.name not in ("user_idx", "n")]
    user_rows = users.select(
        ublock("user_idx").alias("ublock"), F.explode(F.sequence(F.lit(0), F.lit(ib - 1))).alias("iblock"),
        F.lit("u").alias("kind"), "user_idx", F.lit(None).cast("int").alias("item_idx"),
        F.col("n").cast("int").alias("n"), *[f.name for f in payload],
    )
    seen_rows = seen.join(wants.select("user_idx"), "user_idx", "left_semi").select(
        ublock("user_idx").alias("ublock"), iblock("item_idx").alias("iblock"), F.lit("s").alias("kind"),
        "user_idx", "item_idx", F.lit(None).cast("int").alias("n"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in payload],
    )
    item_rows = items.select(
        F.explode(F.sequence(F.lit(0), F.lit(ub - 1))).alias("ublock"), iblock("item_idx").alias("iblock"), "*"
    )
    # The blocks are small but costly to score: an explicit count keeps adaptive execution from
    # merging them into one task.
    tasks = min(2 * ub * ib, MOST_TASKS)
    left = user_rows.unionByName(seen_rows).repartition(tasks, "ublock", "iblock").groupBy("ublock", "iblock")
    right = item_rows.repartition(tasks, "ublock", "iblock").groupBy("ublock", "iblock")
    return left.cogroup(right).applyInPandas(partial(_best_unseen, score_block=score_block, read=read, tile=tile, highest=highest), _OUT)


def top_unseen(
    user_factors: DataFrame, item_factors: DataFrame, wants: DataFrame, seen: DataFrame, **sizes: int
) -> DataFrame:
    """Best ``n`` unseen items per wanted user from ALS factors ((id, features) frames).

    Users without factors get nothing; items without factors are never served. ``sizes`` are
    the block and tile sizes of ``top_unseen_by``.
    """
    users = user_factors.select(F.col("id").alias("user_idx"), "features")
    items = item_factors.select(F.col("id").alias("item_idx"), "features")
    return top_unseen_by(users, items, wants, seen, DotScores(), factor_matrix, **sizes)
