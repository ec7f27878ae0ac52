"""A whole run on DataFrames you already hold.

Single operations live in ``reviewrec.operators``; jobs over a data directory
in ``reviewrec.plans``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrec.functions.ratings import enhanced_rating
from reviewrec.operators import als as als_ops
from reviewrec.operators import index as idx
from reviewrec.operators import prepare as prep
from reviewrec.operators import recommend as rec
from reviewrec.operators import reports
from reviewrec.operators import sentiment as sent
from reviewrec.operators.blockscore import top_unseen
from reviewrec.plans.serving import serve


@dataclass(frozen=True)
class PipelineResult:
    """DataFrames and fits of one whole run."""

    staged: DataFrame
    scored: DataFrame
    sentiment: sent.SentimentFit
    users: DataFrame
    items: DataFrame
    factors: als_ops.FactorFit
    recommendations: DataFrame
    summary: DataFrame


def run_pipeline(reviews: DataFrame, products: DataFrame, requests: DataFrame) -> PipelineResult:
    """Validate and join, learn sentiment, blend, index, fit ALS, serve every request."""
    staged = prep.load_reviews(reviews, products).persist()
    rows = sent.sentiment_inputs(staged)
    fit = sent.fit_sentiment(rows)
    scored = sent.score_sentiment(fit.model, rows).persist()
    users, items = idx.build_id_index(staged)
    blended = scored.withColumn("enhanced_rating", enhanced_rating(F.col("rating"), F.col("sentiment_score")))
    triples = idx.apply_index(blended, users, items).select(
        "review_id", F.col("user_idx").alias("user"), F.col("item_idx").alias("item"),
        F.col("enhanced_rating").alias("rating"),
    ).persist()
    factors = als_ops.fit_factors(triples)

    def best_unseen(wants: DataFrame, seen: DataFrame) -> DataFrame:
        return top_unseen(factors.model.userFactors, factors.model.itemFactors, wants, seen)

    recs = serve(staged, requests, users, items, rec.product_display(scored), score_unseen=best_unseen).persist()
    summary = reports.run_summary(staged, users, items, fit.auc, recs)
    return PipelineResult(staged, scored, fit, users, items, factors, recs, summary)

