"""Token counts of whole texts, by the public libraries that own the vocabulary formats.

Only lengths leave the workers. Texts are cut at spaces between visible characters,
where no token can cross; each worker encodes a word once and remembers its length.
New words go to the library in batches of about equal bytes, so a batch of long
words needs no more memory than one of short words.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewrec.llm.common import per_process, with_columns_from_arrow

_CUT = re.compile(r"(?<=\S)(?= \S)")


def balanced_batches(pieces: Iterable[str], max_bytes: int = 1 << 18) -> Iterator[list[str]]:
    """``pieces`` in runs of about ``max_bytes``; a longer piece is a run of its own."""
    batch, held = [], 0
    for piece in pieces:
        batch.append(piece)
        held += len(piece) + 16
        if held >= max_bytes:
            yield batch
            batch, held = [], 0
    if batch:
        yield batch


class LengthCounter:
    """Counts tokens with ``tokenizers`` (.json files) or ``sentencepiece`` (.model files)."""

    #: Most words remembered between batches, and the length of the longest of them: together they bound the memory.
    REMEMBERED_WORDS = 400_000
    LONGEST_REMEMBERED = 40

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.words: dict[str, int | None] = {}
        self.pieces = path.endswith(".model")
        if self.pieces:
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_file=path)
            self.lengths = lambda batch: [len(ids) for ids in model.encode(batch, num_threads=1)]
        else:
            from tokenizers import Tokenizer

            model = Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self.lengths = lambda batch: [len(e) for e in model.encode_batch_fast(batch, add_special_tokens=False)]

    def _count_pieces(self, pieces: Iterable[str]) -> dict[str, int]:
        return {p: n for batch in balanced_batches(pieces) for p, n in zip(batch, self.lengths(batch))}

    def count_batch(self, texts: list[str]) -> list[int]:
        """Tokens of each text; texts in which white space touches a space are cut elsewhere."""
        # Sentence pieces put the space before a word themselves.
        space = "" if self.pieces else " "
        cut = [text.split(" ") for text in texts]
        firsts = [words.pop(0) for words in cut]
        if len(self.words) > self.REMEMBERED_WORDS:
            self.words.clear()
        new = set().union(*cut).difference(self.words)
        touching = {w for w in new if not w or w[0].isspace() or w[-1].isspace()}
        counts = self._count_pieces({space + w for w in new - touching} | set(firsts))
        self.words.update({w: None if w in touching else counts[space + w] for w in new})
        out = []
        for text, first, words in zip(texts, firsts, cut):
            found = [counts[first], *map(self.words.__getitem__, words)]
            if None in found or words and (not first or first[-1].isspace()):
                parts = [text] if self.pieces else _CUT.split(text)
                known = self._count_pieces(set(parts))
                found = [known[p] for p in parts]
            out.append(sum(found))
        for word in new:
            if len(word) > self.LONGEST_REMEMBERED:
                del self.words[word]
        return out


def with_token_counts(docs: DataFrame, tokenizer_path: str, limit: int, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    No begin, end or other special tokens are added. A null text counts as empty.
    """
    def run(columns: dict[str, pa.Array]) -> dict:
        counter = per_process(f"token-counts:{tokenizer_path}", lambda: LengthCounter(tokenizer_path))
        texts = [t or "" for t in columns["text"].to_pylist()]
        counts = counter.count_batch(texts)
        return {"n_bytes": [len(t.encode()) for t in texts], "n_tokens": counts, "over_limit": [n > limit for n in counts]}

    new = T.StructType().add("n_bytes", T.LongType()).add("n_tokens", T.LongType()).add("over_limit", T.BooleanType())
    return with_columns_from_arrow(docs, {"text": text}, run, new)
