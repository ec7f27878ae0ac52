"""Serving every request in one plan, for any scorer.

A scorer finds each user's best unseen items (the factor model does it
block-wise), or scores given (user, item) pairs when the candidate set is
capped. Everything around it (seen items, ranking, per-request prefixes,
display data) is shared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrec.functions.ratings import clip_prediction
from reviewrec.operators.recommend import (
    candidate_items,
    rank_unseen,
    rated_items,
    request_sizes,
    serve_requests,
    user_list_sizes,
)
from reviewrec.operators.ranking import top_n_per_group


def user_lists(
    staged: DataFrame,
    requests: DataFrame,
    users: DataFrame,
    items: DataFrame,
    score_pairs: Callable[[DataFrame], DataFrame] | None = None,
    max_candidates: int | None = None,
    score_unseen: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """(user_idx, rank, parent_asin, item_idx, raw_prediction, predicted_rating).

    Uncapped: ``score_unseen`` gets (user_idx, n) and the seen
    (user_idx, item_idx) pairs and returns each user's best n unseen
    (user_idx, item_idx, raw_prediction).
    Capped: the first ``max_candidates`` unseen products by id are scored by
    ``score_pairs`` ((user_idx, item_idx, user_id, parent_asin) in,
    raw_prediction added) and ranked.
    """
    sizes = request_sizes(requests)
    wants = user_list_sizes(sizes, users)
    rated = rated_items(staged, wants.select("user_id"))
    if max_candidates is None:
        rated_idx = rated.join(items, "parent_asin").join(users, "user_id").select("user_idx", "item_idx")
        cands = score_unseen(wants.select("user_idx", "n"), rated_idx)
        ranked = rank_unseen(cands, items, wants)
    else:
        cands = candidate_items(wants.select("user_id"), items, rated, max_candidates)
        pairs = cands.join(users, "user_id").select("user_idx", "item_idx", "user_id", "parent_asin")
        scored = score_pairs(pairs).join(wants.select("user_idx", "n"), "user_idx")
        order = [F.col("raw_prediction").desc(), F.col("parent_asin").asc()]
        ranked = top_n_per_group(scored, ["user_idx"], order, "n").select(
            "user_idx", "rank", "parent_asin", "item_idx", "raw_prediction"
        )
    return ranked.withColumn("predicted_rating", clip_prediction(F.col("raw_prediction")))


def serve(
    staged: DataFrame,
    requests: DataFrame,
    users: DataFrame,
    items: DataFrame,
    display: DataFrame,
    **scoring,
) -> DataFrame:
    """One row per (request_id, rank) for every servable request."""
    lists = user_lists(staged, requests, users, items, **scoring)
    return serve_requests(request_sizes(requests), users, lists, display)
