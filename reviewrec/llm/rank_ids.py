"""Token ids of whole texts by merge ranks, for jobs that only need the ids.

A byte-level vocabulary whose ids rise in the order of its merge rules can be
read as a table of ranks, which ``tiktoken`` encodes by. The ids are those of
the ``tokenizers`` library for the same file.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from reviewrec.llm.bpe import PRE_TOKEN, byte_characters, read_vocabulary
from reviewrec.llm.common import per_process, with_columns_from_arrow


class RankEncoder:
    """Encoder for a byte-level vocabulary file in ``tokenizers`` JSON format."""

    def __init__(self, path: str):
        vocab, merges, special = read_vocabulary(path)
        made = [vocab[a + b] for a, b in merges]
        if made != sorted(set(made)) or len(made) + 256 != len(vocab.keys() - special.keys()):
            raise ValueError("the ids of this vocabulary do not follow its merge rules")
        as_byte = {c: b for b, c in enumerate(byte_characters())}
        ranks = {bytes(as_byte[c] for c in t): i for t, i in vocab.items() if t not in special}
        self.size = max([*ranks.values(), *special.values()]) + 1
        self.by_rank = tiktoken.Encoding("ranks", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens=special)
        self.library = Tokenizer.from_file(path)
        self.known: set[str] = set()

    def _has_unknown_characters(self, text: str) -> bool:
        """Whether ``text`` holds code points of a later Unicode version, which libraries may class differently."""
        new = set() if text.isascii() else set(text) - self.known
        unknown = {c for c in new if unicodedata.category(c) == "Cn"}
        self.known |= new - unknown
        return bool(unknown)

    def encode(self, text: str) -> np.ndarray:
        if not self._has_unknown_characters(text):
            try:
                return self.by_rank.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                # Its pattern search gives up on very long runs of white space.
                pass
        return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def with_ids(docs: DataFrame, tokenizer_path: str, text: str = "text", id_bytes: int = 4) -> DataFrame:
    """``docs`` with ``ids``: binary, little-endian unsigned integers of ``id_bytes`` bytes, 2 or 4.

    A null text counts as empty and has no ids. Strings of special tokens inside a text become those
    tokens. An existing column ``ids`` is replaced; all others stay.
    """
    def run(columns: dict[str, pa.Array]) -> dict:
        tool = per_process(f"rank-encoder:{tokenizer_path}", lambda: RankEncoder(tokenizer_path))
        if tool.size > 1 << 8 * id_bytes:
            raise ValueError(f"ids of this vocabulary do not fit {id_bytes} bytes")
        return {"ids": [tool.encode(t.as_py() or "").astype(f"<u{id_bytes}").tobytes() for t in columns["text"]]}

    return with_columns_from_arrow(docs, {"text": text}, run, T.StructType().add("ids", T.BinaryType()))
