"""Cleaning and tokenising on random strings, against a direct Python
statement of the rules."""

import random
import re

from pyspark.sql import functions as F

from reviewrec.functions.text import clean_text
from reviewrec.operators.features import tokenize

# White space of the cleaning rule, as code points.
WHITE = (
    [chr(c) for c in range(0x09, 0x0E)] + [chr(c) for c in range(0x1C, 0x21)]
    + ["\u0085", "\u00a0", "\u1680"] + [chr(c) for c in range(0x2000, 0x200B)]
    + ["\u2028", "\u2029", "\u202f", "\u205f", "\u3000"]
)
# Letters, digits and punctuation, accented and non-Latin letters, an emoji,
# and characters that look like space but are not in the rule (zero-width
# space, byte-order mark, Arabic-Indic digit zero).
OTHER = list("aZqQ09!?.,'\"<>/-_") + ["\u00e9", "\u00df", "\u4e2d", "\U0001F600", "\u200b", "\ufeff", "\u0660"]


def expected_clean(text):
    if text is None:
        return ""
    white = "".join(WHITE)
    kept = "".join(ch for ch in text if ("a" <= ch <= "z") or ("A" <= ch <= "Z") or ch in white)
    return kept.lower().strip(white)


def expected_tokens(cleaned):
    parts = re.split("[\t\n\x0b\x0c\r ]", cleaned.lower())
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return parts


def test_random_strings(spark):
    rng = random.Random(20)
    alphabet = WHITE + OTHER
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(3000)] + [None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    cleaned = df.withColumn("cleaned_text", clean_text(F.col("text")))
    rows = {r.i: (r.cleaned_text, r.tokens) for r in tokenize(cleaned).collect()}
    for i, t in enumerate(texts):
        want = expected_clean(t)
        assert rows[i][0] == want, (t, rows[i][0], want)
        assert rows[i][1] == expected_tokens(want), (want, rows[i][1])
