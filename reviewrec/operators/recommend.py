"""Serving: what each requested user has seen, candidates, ranking, display.

All requests are served by one plan. A user's list is computed once, up to
the largest size any of their requests asks for, and each request takes its
own prefix. Keys are matched byte for byte, so a user id with a stray space
or in lower case is an unknown user and gets nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrec.operators.ranking import top_n_per_group

DEFAULT_ITEMS = 5
BROADCAST_PRODUCTS = 200_000
UNKNOWN_TITLE = "Unknown Product"


def requested_users(requests: DataFrame) -> DataFrame:
    """Distinct non-null user ids of the request queue."""
    return requests.select("user_id").where(F.col("user_id").isNotNull()).distinct()


def rated_items(staged: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct (user_id, parent_asin) reviewed by one of ``users``."""
    return staged.select("user_id", "parent_asin").join(users, "user_id", "left_semi").distinct()


def request_sizes(requests: DataFrame, default: int = DEFAULT_ITEMS) -> DataFrame:
    """request_id, user_id and n (null means ``default``); n <= 0 serves nothing."""
    n = F.coalesce(F.col("num_items"), F.lit(default))
    return requests.where(F.col("user_id").isNotNull()).select("request_id", "user_id", n.alias("n"))


def user_list_sizes(sizes: DataFrame, users: DataFrame) -> DataFrame:
    """(user_id, user_idx, n): the longest list any request of a known user wants."""
    wanted = sizes.where(F.col("n") > 0).groupBy("user_id").agg(F.max("n").alias("n"))
    return wanted.join(users, "user_id")


def candidate_items(
    users: DataFrame, items: DataFrame, rated: DataFrame, max_candidates: int = 100, chunk: int = 4096
) -> DataFrame:
    """For each indexed user, the first ``max_candidates`` unseen products by item_idx.

    ``users`` holds (user_id) of indexed users, ``items`` the (parent_asin,
    item_idx) dictionary and ``rated`` the seen (user_id, parent_asin) pairs.
    Item ids are dense, so the first ``max_candidates`` unseen ids lie below
    ``max_candidates + seen``: each user expands to that many ids, an
    equi-join maps them to products, and the seen ones are anti-joined away.
    The expansion is bounded by the user's own review count, never by the
    catalogue size. All users share the lowest ids, so the dictionary rows
    below the largest bound are broadcast while they are few; beyond
    ``BROADCAST_PRODUCTS`` the skewed join is left to adaptive execution.
    """
    seen = rated.groupBy("user_id").agg(F.count("*").alias("_seen"))
    upto = F.lit(max_candidates) + F.coalesce(F.col("_seen"), F.lit(0))
    bounds = users.join(seen, "user_id", "left").select("user_id", upto.cast("int").alias("_upto"))
    # Ids are generated in chunks of ``chunk`` rows, and the chunks are spread
    # over tasks first, so a very active user never becomes one huge array.
    chunks = bounds.select(
        "user_id", "_upto", F.explode(F.sequence(F.lit(0), ((F.col("_upto") - 1) / chunk).cast("int"))).alias("_c")
    ).repartition("user_id", "_c")
    start = F.col("_c") * chunk
    ids = chunks.select(
        "user_id", F.explode(F.sequence(start, F.least(start + chunk, F.col("_upto")) - 1)).alias("item_idx")
    )
    most = bounds.agg(F.max("_upto")).first()[0] or 0
    lowest = items.where(F.col("item_idx") < most)
    # Ids past the last product find no dictionary row and drop out here.
    unseen = ids.join(F.broadcast(lowest) if most <= BROADCAST_PRODUCTS else lowest, "item_idx").join(rated, ["user_id", "parent_asin"], "left_anti")
    ranked = top_n_per_group(unseen, ["user_id"], [F.col("item_idx")], max_candidates)
    return ranked.select("user_id", "parent_asin", "item_idx")


def product_display(scored: DataFrame, score_col: str = "sentiment_score") -> DataFrame:
    """Per product: a display title and the score of one fixed review.

    The chosen rows of a product are those with its lowest review_id. The
    title is the least non-empty title among them in binary order, else
    'Unknown Product'; the score is that row's score, or 0.0 when missing.
    A ``min`` over a struct does it in one partially aggregated pass, so the
    bestseller's rows are reduced before the shuffle.
    """
    no_title = F.col("title").isNull() | (F.col("title") == "")
    pick = F.min(F.struct(F.col("review_id"), no_title.alias("_nt"), F.col("title"), F.col(score_col).alias("_s")))
    best = scored.groupBy("parent_asin").agg(pick.alias("p"))
    title = F.when(F.col("p._nt"), F.lit(UNKNOWN_TITLE)).otherwise(F.col("p.title"))
    return best.select(
        "parent_asin",
        title.alias("product_title"),
        F.coalesce(F.col("p._s"), F.lit(0.0)).alias("sentiment_score"),
    )


def rank_unseen(candidates: DataFrame, items: DataFrame, sizes: DataFrame) -> DataFrame:
    """Each user's top unseen products from scored candidates.

    ``candidates``: (user_idx, item_idx, raw_prediction), holding at least each
    user's top ``n`` unseen items and none already seen; ``sizes``:
    (user_idx, n). Ordered by raw prediction descending, then product id
    ascending, so predictions above 5 keep their order although they serve
    as 5.0. Ids follow the order of the keys, so rows are ranked by id and
    only the winners meet the dictionary.
    """
    sized = candidates.join(sizes.select("user_idx", "n"), "user_idx")
    order = [F.col("raw_prediction").desc(), F.col("item_idx").asc()]
    return top_n_per_group(sized, ["user_idx"], order, "n").join(items, "item_idx").select(
        "user_idx", "rank", "parent_asin", "item_idx", "raw_prediction"
    )


def serve_requests(
    sizes: DataFrame, users: DataFrame, user_lists: DataFrame, display: DataFrame
) -> DataFrame:
    """One row per (request_id, rank): each request's prefix of its user's list.

    ``sizes``: request_id, user_id, n; ``users``: (user_id, user_idx);
    ``user_lists``: ranked (user_idx, rank, parent_asin, predicted_rating);
    ``display``: product_display output.
    """
    asked = sizes.where(F.col("n") > 0).join(users, "user_id")
    served = asked.join(user_lists, "user_idx").where(F.col("rank") <= F.col("n"))
    return served.join(display, "parent_asin", "left").select(
        "request_id",
        "user_id",
        F.col("rank").cast("int").alias("rank"),
        F.col("parent_asin").alias("product_id"),
        F.coalesce(F.col("product_title"), F.lit(UNKNOWN_TITLE)).alias("product_title"),
        F.col("predicted_rating").cast("double").alias("predicted_rating"),
        F.coalesce(F.col("sentiment_score"), F.lit(0.0)).alias("sentiment_score"),
    )
