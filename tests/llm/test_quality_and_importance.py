"""Quality rules and importance resampling against direct computations."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from pyspark.sql import functions as F

from reviewrec.llm import importance, repetition


def repeats_by_comparison(words):
    """Longest passage from every position on that occurs elsewhere, by comparing all pairs."""
    out = [0] * len(words)
    for i in range(len(words)):
        for j in range(len(words)):
            n = 0
            while i != j and max(i, j) + n < len(words) and words[i + n] == words[j + n] and words[i + n] >= 0:
                n += 1
            out[i] = max(out[i], n)
    return out


def test_repeats_match_a_comparison_of_all_pairs():
    for seed in range(200):
        rng = random.Random(seed)
        words = [rng.choice([-1, 0, 1, 2][seed % 2:3 + seed % 2]) for _ in range(rng.randrange(30))]
        assert repetition.longest_repeats(np.array(words, dtype=np.int64)).tolist() == repeats_by_comparison(words)


def texts(seed, number):
    """Invented texts with repeated passages and lines, symbols, and letters beyond ASCII."""
    rng = random.Random(seed)
    made = []
    for _ in range(number):
        words = [rng.choice(["valve", "Éclair", "leaks", "|", "#5", "a", "the", "12"]) for _ in range(rng.randrange(60))]
        if rng.random() < 0.5:
            words += words[: rng.randrange(1, 40)]
        made.append("".join(w + rng.choice([" ", "\n", "\t ", "\xa0"]) for w in words))
    return [*made, "", None, "same line\nsame line\n same line\n\n\n", "word " * 5_000, "x" * 100_000]


def test_quality_counts_match_a_direct_count(spark):
    rows = [(i, t, "n/a") for i, t in enumerate(texts(3, 80))] * 2
    table = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    found = repetition.with_quality(table).collect()
    assert len(found) == len(rows)
    for r in found:
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7)) if len(words) < 1_000 else None
        if grams is None:
            assert r["n_repeat_words"] == 5_000 and r["longest_repeat"] == 4_999 and not r["kept"]
            continue
        inside = {i + k for i in range(len(words) - 7) if grams[tuple(words[i:i + 8])] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed)
        assert not (failed and r["kept"])
        repeat = repeats_by_comparison([words.index(w) for w in words])
        span = {i + k for i, n in enumerate(repeat) if n >= 5 for k in range(n)}
        assert r["n_covered_words"] == len(span) and r["longest_repeat"] == max(repeat, default=0)
        assert r["kept"] == (not failed and len(span) <= 0.4 * len(words) and max(repeat) <= 50)
    assert repetition.with_quality(table.limit(0)).collect() == []


def test_radix_sort_matches_a_sort(spark):
    rng = random.Random(4)
    rows = [(rng.choice([-(2**63), -5, 0, 7, 2**40, 2**63 - 1]), rng.randrange(-3_000, 3_000), "x") for _ in range(3_000)]
    table = spark.createDataFrame(rows, "a long, b long, position string").repartition(7)
    found = importance.radix_sorted(table.select("a", "b"), F.col("a"), F.col("b")).collect()
    assert sorted(r["position"] for r in found) == list(range(len(rows)))
    assert [(r["a"], r["b"]) for r in sorted(found, key=lambda r: r["position"])] == sorted(r[:2] for r in rows)


def test_draw_matches_a_direct_computation(spark):
    docs = [(i * 3 - 50, t) for i, t in enumerate(texts(8, 150))]
    target = [(0, "The valve leaks, the valve leaks."), (1, None), (2, "Éclair 12")]
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def buckets(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [zlib.crc32(w.encode()) % 10_000 for w in split.findall(lower)]

    in_docs, in_target = (Counter(b for _, t in rows for b in buckets(t)) for rows in (docs, target))
    s, t = in_docs.total(), in_target.total()
    want = {}
    for i, text in docs:
        found = buckets(text)
        gain = [math.floor(1000 * math.log((in_target[b] + 1) * (s + 10_000) / ((in_docs[b] + 1) * (t + 10_000)))) for b in found]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    eligible = sorted((i for i in want if want[i][0] >= 20), key=lambda i: (-want[i][2], i))
    for rank, i in enumerate(eligible[:len(eligible) * 10 // 100], 1):
        want[i][3] = rank
    args = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(target, "item_id long, text string")
    found = {r["doc_id"]: list(r)[1:] for r in importance.resample(*args, percent=10, seed=2024).collect()}
    assert found == want
    twice = args[0].unionByName(args[0]).unionByName(spark.createDataFrame([(None, "word " * 30)], args[0].schema))
    ranks = [r["rank"] for r in importance.resample(twice, args[1], percent=100, seed=1).collect() if r["rank"]]
    assert sorted(ranks) == list(range(1, 2 * len(eligible) + 2))
    assert importance.resample(args[0].limit(0), args[1].limit(0), percent=10, seed=1).collect() == []


def test_longer_runs_of_words():
    for n in range(12):
        text = b" ".join(b"w%d" % i for i in range(n))
        for longest in (1, 2, 3):
            found = importance.features(text, longest, 10_000)
            assert len(found) == sum(max(0, n - k) for k in range(longest))
