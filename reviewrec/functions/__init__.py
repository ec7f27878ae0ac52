"""Column expressions: text cleaning, seeded hashing, rating arithmetic."""

from reviewrec.functions.hashing import md5_int32, seeded_bucket, seeded_split
from reviewrec.functions.ratings import (
    clip_prediction,
    enhanced_rating,
    positive_probability,
    sentiment_label,
)
from reviewrec.functions.text import clean_text, text_length

__all__ = [
    "clean_text",
    "clip_prediction",
    "enhanced_rating",
    "md5_int32",
    "positive_probability",
    "seeded_bucket",
    "seeded_split",
    "sentiment_label",
    "text_length",
]
