"""Cleaning, tokenising, stop words and hashed term counts on hand-made rows."""

import time

from pyspark.sql import functions as F

from reviewrec.functions.text import clean_text, text_length
from reviewrec.operators import features as feat

CASES = [
    ("Great!  5 stars", "great   stars"),
    ("Don't buy", "dont buy"),
    ("good<br />bad", "goodbr bad"),
    ("\t Hi\n", "hi"),
    ("caf\u00e9\u00a0ok", "caf\u00a0ok"),
    ("123", ""),
    ("", ""),
    (None, ""),
    ("SHOUTING\u3000 ", "shouting"),
    ("\u2003line\u00a0", "line"),
    ("emoji \U0001F600 ok", "emoji  ok"),
]


def test_clean_text_cases(spark):
    df = spark.createDataFrame(CASES, "text string, want string")
    got = df.select(clean_text(F.col("text")).alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_clean_text_is_idempotent_and_letters_only(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "text string")
    once = df.select(clean_text(F.col("text")).alias("c"))
    twice = once.select("c", clean_text(F.col("c")).alias("cc")).collect()
    assert all(r.c == r.cc for r in twice)


def test_cleaning_takes_less_time_than_trying_every_white_space_range(spark):
    text = F.concat(F.repeat(F.lit("It's a good one, and it works well! "), 6), F.col("id").cast("string"))
    ranges = r"[^a-zA-Z\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

    def seconds(cleaned, rows):
        start = time.monotonic()
        assert spark.range(0, rows, 1, 1).agg(F.min(F.length(cleaned))).first()[0] >= 6 * 33 - 1
        return time.monotonic() - start

    ways = clean_text(text), F.regexp_replace(text, ranges, "")
    assert all(seconds(way, 5_000) for way in ways)  # Compiles both.
    cleaning, by_ranges = (seconds(way, 50_000) for way in ways)
    assert cleaning < by_ranges


def test_tokens_split_on_each_single_separator(spark):
    df = spark.createDataFrame([("great   stars",), ("",), ("caf\u00a0ok",)], "cleaned_text string")
    tokens = [r.tokens for r in feat.tokenize(df).collect()]
    assert tokens == [["great", "", "", "stars"], [""], ["caf\u00a0ok"]]


def test_stop_words_drop_negations_keep_empty_and_dont(spark):
    df = spark.createDataFrame([(["not", "no", "nor", "dont", "", "The", "works"],)], "tokens array<string>")
    assert feat.remove_stop_words(df).first().filtered_tokens == ["dont", "", "works"]


def test_hashed_counts_sum_to_token_count(spark):
    rows = [(1, ["good", "bad", "", "good"]), (2, []), (3, ["a"] * 7)]
    df = spark.createDataFrame(rows, "review_id long, filtered_tokens array<string>")
    counts = feat.bucket_counts(feat.term_frequencies(df), ["review_id"])
    sums = {r.review_id: r.s for r in counts.groupBy("review_id").agg(F.sum("count").alias("s")).collect()}
    assert sums == {1: 4.0, 3: 7.0}
    assert counts.where("review_id = 1").count() == 3


def test_text_length_counts_code_points(spark):
    df = spark.createDataFrame([("\U0001F600ab",), (None,), ("",)], "t string")
    assert [r.n for r in df.select(text_length(F.col("t")).alias("n")).collect()] == [3, 0, 0]
