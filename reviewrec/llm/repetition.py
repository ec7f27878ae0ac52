"""Quality rules for texts, the repetition among them read off a suffix array.

All suffixes of a text, taken word by word, are sorted; how many words two neighbours of
the sorted list begin with together is the value of a longest-common-prefix interval. The
deepest interval around a suffix is the longest passage starting there that the text
holds again. These passages are maximal repeats and what lies within them; the union of
their spans is the repeated part of the text. A text fails if that part or its longest
repeat is too large.

Sorting doubles the number of compared words in each step and looks only at suffixes that
are still equal. Many texts are sorted together; their suffixes are never equal to each other's.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reviewrec.llm.common import with_columns_from_arrow

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def longest_repeats(words: np.ndarray) -> np.ndarray:
    """For every position, how many words from there on occur in the same order elsewhere.

    ``words`` are numbers; a negative one ends a text and equals nothing, not even itself.
    """
    n = len(words)
    repeat = np.zeros(n, dtype=np.int64)
    if n < 2:
        return repeat
    # rank: where a suffix's group of equal beginnings starts in the sorted list.
    keys = np.where(words < 0, np.arange(n, dtype=np.int64) - n, words)
    order = np.argsort(keys, kind="stable")
    rank, open_, levels = _ranks(keys[order], order, np.arange(n), np.empty(n, dtype=np.int64)), order, []
    place = np.empty(n, dtype=np.int64)
    place[order] = np.arange(n)
    width = 1
    while True:
        levels.append(rank.copy())
        # Suffixes whose beginning of ``width`` words occurs once are in their final place.
        size = np.bincount(rank, minlength=n)
        open_ = open_[size[rank[open_]] > 1]
        if not len(open_):
            break
        # At most one of several equal beginnings is a whole suffix; it comes first.
        after = np.where(open_ + width < n, rank[np.minimum(open_ + width, n - 1)] + 1, 0)
        first = rank[open_]
        by = np.lexsort((after, first))
        open_ = open_[by]
        slots = np.sort(place[open_])
        place[open_] = slots
        rank = _ranks(first[by] * (n + 2) + after[by], open_, slots, rank)
        width *= 2
    ordered = np.empty(n, dtype=np.int64)
    ordered[place] = np.arange(n)
    a, b = ordered[:-1], ordered[1:]
    common = np.zeros(n - 1, dtype=np.int64)
    for level in range(len(levels) - 1, -1, -1):
        at, to = a + common, b + common
        inside = np.maximum(at, to) < n
        equal = inside & (levels[level][np.minimum(at, n - 1)] == levels[level][np.minimum(to, n - 1)])
        common += equal << level
    np.maximum.at(repeat, a, common)
    np.maximum.at(repeat, b, common)
    return repeat


def _ranks(keys: np.ndarray, suffixes: np.ndarray, slots: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """``rank`` with that of the sorted ``suffixes``: the slot at which their run of equal ``keys`` begins."""
    starts = np.concatenate([[True], keys[1:] != keys[:-1]])
    rank[suffixes] = slots[np.flatnonzero(starts)[np.cumsum(starts) - 1]]
    return rank


def covered(repeat: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a repeated passage of at least ``least`` words."""
    starts = np.flatnonzero(repeat >= least)
    edges = np.zeros(len(repeat) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + repeat[starts], -1)
    return np.cumsum(edges)[:-1] > 0


def windows(repeat: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a window of ``size`` words that occurs twice or more."""
    return covered(np.where(repeat >= size, size, 0), size)


def _measure(texts: list[bytes], window: int, least: int) -> dict[str, list[int]]:
    """Word counts and repeated words of many texts, sorted together."""
    split = [t.split() for t in texts]
    sizes = np.array([len(w) for w in split])
    flat = [w for words in split for w in words + [None]]
    codes = pa.array(flat, pa.binary()).dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    of = np.repeat(np.arange(len(texts)), sizes + 1)
    # Equal words of different texts get different numbers.
    codes = np.where(codes < 0, -1, of * (int(codes.max(initial=0)) + 1) + codes)
    repeat = longest_repeats(codes)
    longest = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(longest, of, repeat)
    return {
        "n_words": sizes.tolist(), "longest_repeat": longest.tolist(),
        "n_repeat_words": np.bincount(of[windows(repeat, window)], minlength=len(texts)).tolist(),
        "n_covered_words": np.bincount(of[covered(repeat, least)], minlength=len(texts)).tolist(),
    }


def with_quality(
    docs: DataFrame, text: str = "text", least_words: int = 20, window: int = 8, most_repeated_percent: int = 30,
    least_repeat: int = 5, most_covered_percent: int = 40, longest_repeat_words: int = 50,
) -> DataFrame:
    """``docs`` with counts that describe each text, and whether it is good enough to keep.

    Words are separated by ASCII white space. ``word_chars`` counts their characters, ``n_symbols``
    marks of markup and tables, ``n_dup_lines`` lines with a word that equal an earlier line, and
    ``n_repeat_words`` words in passages of ``window`` words that occur twice or more.
    ``base_failed``: fewer than ``least_words`` words, or over ``most_repeated_percent`` of them
    repeated so. ``n_covered_words`` counts the words in repeats of any length from ``least_repeat``
    on, ``longest_repeat`` the words of the longest. ``kept`` also asks that the first is at most
    ``most_covered_percent`` of all words and the second at most ``longest_repeat_words``. A null text
    has no words and fails. Columns of ``docs`` with these names are replaced, all others stay.
    """
    def run(columns: dict[str, pa.Array]) -> dict:
        texts = [t or b"" for t in columns["text"].cast(pa.binary()).to_pylist()]
        out = _measure(texts, window, least_repeat)
        lines = [[line for line in t.split(b"\n") if line.strip(SPACES)] for t in texts]
        out["word_chars"] = [len(t.translate(None, SPACES + CONTINUATION_BYTES)) for t in texts]
        out["n_symbols"] = [len(t) - len(t.translate(None, SYMBOLS)) for t in texts]
        out["n_dup_lines"] = [len(found) - len(set(found)) for found in lines]
        out["base_failed"] = [n < least_words or 100 * r > most_repeated_percent * n for n, r in zip(out["n_words"], out["n_repeat_words"])]
        out["kept"] = [not failed and 100 * c <= most_covered_percent * n and longest <= longest_repeat_words for failed, c, n, longest in
                       zip(out["base_failed"], out["n_covered_words"], out["n_words"], out["longest_repeat"])]
        return out

    new = T.StructType()
    for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat"):
        new = new.add(name, T.LongType())
    return with_columns_from_arrow(docs, {"text": text}, run, new.add("base_failed", T.BooleanType()).add("kept", T.BooleanType()))
