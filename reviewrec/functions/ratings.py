"""Rating arithmetic: labels, the star/sentiment blend, clipping."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def sentiment_label(rating: Column, positive_min: float = 4.0) -> Column:
    """1.0 for ratings of at least ``positive_min`` stars, else 0.0.

    Three-star and zero ratings are labelled 0.0 as well, so label counts
    treat them as negative even though training leaves them out.
    """
    return F.when(rating >= positive_min, F.lit(1.0)).otherwise(F.lit(0.0))


def positive_probability(probability: Column) -> Column:
    """Element 1 of a classifier's probability vector; 0.5 when unavailable.

    ``vector_to_array`` fails on null, so it is guarded before ``get``,
    which itself yields null for a vector shorter than two.
    """
    p1 = F.when(probability.isNotNull(), F.get(vector_to_array(probability), 1))
    return F.coalesce(p1, F.lit(0.5))


def enhanced_rating(
    rating: Column, score: Column, star_weight: float = 0.7, sentiment_weight: float = 0.3,
    scale: float = 5.0,
) -> Column:
    """``rating*0.7 + score*5*0.3``: stars blended with a [0, 1] sentiment score.

    Not clipped, so a low rating with a low score falls below one star.
    """
    return rating * F.lit(star_weight) + score * F.lit(scale) * F.lit(sentiment_weight)


def clip_prediction(prediction: Column, lo: float = 1.0, hi: float = 5.0) -> Column:
    """Clamp to [lo, hi]; null stays null (``least``/``greatest`` would not)."""
    return (
        F.when(prediction < lo, F.lit(lo))
        .when(prediction > hi, F.lit(hi))
        .otherwise(prediction)
    )
