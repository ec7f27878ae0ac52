"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

A pre-token's encoding is built left to right. For every prefix exactly one
token can end its encoding: of the vocabulary tokens that are suffixes of the
prefix, the one that is compatible with the last token of the prefix before
it. Two adjacent tokens are compatible when BPE, applied to their joined
bytes, gives back the same two tokens. The last token of every prefix is
stored; following them back from the end gives the ids.

Texts are cut at single spaces between visible characters, where no token can
cross, so each distinct word is encoded once per worker and remembered in a
cache of bounded size. Texts of any length need memory only for their ids.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from reviewrec.llm.common import per_process, with_columns_from_arrow

PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the others follow from U+0100 on, in byte order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


_CUT = re.compile(r"(?<=\S)(?= \S)")


class BytePairEncoder:
    """Encoder for a byte-level BPE vocabulary in ``tokenizers`` JSON format.

    Many pre-tokens are encoded together: each step reads one more byte of all of them.
    """

    #: Most words remembered, and the length of the longest of them: together they bound the memory.
    REMEMBERED_WORDS = 300_000
    LONGEST_REMEMBERED = 40
    PAIR_BITS = 20

    def __init__(self, path: str):
        self.path = path
        vocab, merges, self.special = read_vocabulary(path)
        as_byte = {c: b for b, c in enumerate(byte_characters())}
        spelled = {t: bytes(as_byte[c] for c in t) for t in vocab if t not in self.special}
        self.rank = {(vocab[a], vocab[b]): r for r, (a, b) in reversed(list(enumerate(merges)))}
        self.halves = {vocab[a + b]: (vocab[a], vocab[b], r) for r, (a, b) in reversed(list(enumerate(merges)))}
        self.tokens = {b: vocab[t] for t, b in spelled.items() if len(b) == 1 or vocab[t] in self.halves}
        self.beginnings = {t[:n] for t in self.tokens for n in range(len(t) + 1)}
        self.size = np.zeros(max(vocab.values()) + 1, dtype=np.int64)
        self.size[list(self.tokens.values())] = [len(t) for t in self.tokens]
        # The suffix automaton, filled as states are met: the next state for each byte, and the
        # tokens that end in each state, longest first.
        self.states, self.texts = {b"": 0}, [b""]
        self.next = np.full((1024, 256), -1, dtype=np.int32)
        self.ends = np.zeros((1024, 1 + max(map(len, self.tokens))), dtype=np.int32)
        # The latest answers on token pairs, one for each slot of a fixed table.
        self.pairs = np.full(1 << self.PAIR_BITS, -1, dtype=np.int64)
        self.apart = np.zeros(1 << self.PAIR_BITS, dtype=bool)
        self.words: dict[str, bytes] = {}
        self.pre_tokens = regex.compile(PRE_TOKEN)
        self.special_cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") \
            if self.special else None

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def _discover(self, state: int, byte: int) -> None:
        """Add the state after reading ``byte``: the longest suffix read with which some token begins."""
        read = self.texts[state] + bytes([byte])
        while read not in self.beginnings:
            read = read[1:]
        if read not in self.states:
            new = self.states[read] = len(self.texts)
            self.texts.append(read)
            if new == len(self.next):
                self.next = np.concatenate([self.next, np.full_like(self.next, -1)])
                self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
            ends = [self.tokens[read[i:]] for i in range(len(read)) if read[i:] in self.tokens]
            self.ends[new, :len(ends)] = ends
        self.next[state, byte] = self.states[read]

    def compatible(self, left: int, right: int) -> bool:
        """Whether BPE on the joined bytes of two tokens gives back the two tokens.

        The pieces that touch at the border are followed back through the merges that made
        them. Each piece lives until its own next merge; if the two touching pieces can merge
        with each other before either of them is used up, BPE would have joined them.
        """
        left_ends = right_ends = len(self.rank)
        while True:
            joined = self.rank.get((left, right))
            # On equal rank the leftmost pair merges first: the border pair is left of the
            # right piece's own merge and right of the left piece's.
            if joined is not None and joined < left_ends and joined <= right_ends:
                return False
            a, b = self.halves.get(left), self.halves.get(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and a[2] >= b[2]):
                left, left_ends = a[1], a[2]
            else:
                right, right_ends = b[0], b[2]

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``compatible`` for many pairs, most of them remembered."""
        pair = left.astype(np.int64) << 32 | right
        slot = (pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.PAIR_BITS)).astype(np.int64)
        answer = self.apart[slot]
        unknown = np.flatnonzero(self.pairs[slot] != pair)
        if len(unknown):
            new, where = np.unique(pair[unknown], return_inverse=True)
            found = np.array([self.compatible(p >> 32, p & 0xFFFFFFFF) for p in new.tolist()])
            answer[unknown] = found[where]
            first = np.unique(slot[unknown], return_index=True)[1]
            self.pairs[slot[unknown[first]]] = pair[unknown[first]]
            self.apart[slot[unknown[first]]] = answer[unknown[first]]
        return answer

    def encode_pre_tokens(self, tokens: list[bytes]) -> list[bytes]:
        """Ids of pre-tokens, none of them empty, as little-endian unsigned 32-bit integers."""
        if not tokens:
            return []
        sizes = np.array(list(map(len, tokens)))
        order = np.argsort(-sizes, kind="stable")
        start = (np.cumsum(sizes) - sizes)[order]
        sizes = sizes[order]
        letters = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        last = np.zeros(len(letters), dtype=np.int32)
        state = np.zeros(len(tokens), dtype=np.int32)
        longer = len(tokens) - np.cumsum(np.bincount(sizes))
        for at in range(sizes[0]):
            state, here = state[:longer[at]], start[:longer[at]] + at
            byte = letters[here]
            after = self.next[state, byte]
            for pair in np.unique(state[after < 0].astype(np.int64) << 8 | byte[after < 0]).tolist():
                self._discover(pair >> 8, pair & 255)
            state = self.next[state, byte] if (after < 0).any() else after
            open_, choice = np.arange(len(state)), 0
            while len(open_):
                token = self.ends[state[open_], choice]
                size = self.size[token]
                fits = size == at + 1
                rest = np.flatnonzero(~fits)
                fits[rest] = self._compatible(last[here[open_[rest]] - size[rest]], token[rest])
                last[here[open_[fits]]] = token[fits]
                open_, choice = open_[~fits], choice + 1
        return self._follow_back(last, start, sizes, order)

    def _follow_back(self, last: np.ndarray, start: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> list[bytes]:
        """Ids of every pre-token, from the last token of its whole text back to its start."""
        left, of = sizes.copy(), np.arange(len(sizes))
        counts, steps = np.zeros(len(sizes), dtype=np.int64), []
        while len(of):
            token = last[start[of] + left[of] - 1]
            steps.append((of, token))
            counts[of] += 1
            left[of] -= self.size[token]
            of = of[left[of] > 0]
        ends = np.cumsum(counts)
        ids = np.empty(ends[-1], dtype="<u4")
        for step, (of, token) in enumerate(steps, 1):
            ids[ends[of] - step] = token
        packed, out = ids.tobytes(), [b""] * len(sizes)
        for i, end, count in zip(order.tolist(), (4 * ends).tolist(), (4 * counts).tolist()):
            out[i] = packed[end - count:end]
        return out

    def _pre_tokens_of(self, text: str) -> list[str]:
        if not text.isascii() and any(unicodedata.category(c) == "Cn" for c in text):
            # Character classes of code points this Python does not know follow the tokenizer library's Unicode version.
            return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]
        return self.pre_tokens.findall(text)

    def _encode_pieces(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Ids of distinct pieces of text between which no token can cross."""
        pieces = list(pieces)
        special = self.special_cut if self.special_cut and self.special_cut.search("\n".join(pieces)) else None
        cut, words = {}, []
        for piece in pieces:
            if piece[1:].isalpha() and piece[0] == " " and not special:
                words.append(piece)
                continue
            parts = special.split(piece) if special else [piece]
            cut[piece] = [t for p in parts if p for t in ([p] if p in self.special else self._pre_tokens_of(p))]
        distinct = list({t for tokens in cut.values() for t in tokens if t not in self.special}.union(words))
        ids = dict(zip(distinct, self.encode_pre_tokens([t.encode() for t in distinct])))
        ids |= {t: struct.pack("<I", i) for t, i in self.special.items()}
        return {word: ids[word] for word in words} | {piece: b"".join([ids[t] for t in tokens]) for piece, tokens in cut.items()}

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words behind a space. White space at a word's edge gives none: tokens can cross there."""
        found = list(map(self.words.get, words))
        new = [w for w, ids in zip(words, found) if ids is None]
        inner = [w for w in new if w and not w[0].isspace() and not w[-1].isspace()]
        ids = self._encode_pieces([" " + w for w in inner])
        ids = dict.fromkeys(new, b"") | {w: ids[" " + w] for w in inner}
        if len(self.words) > self.REMEMBERED_WORDS:
            self.words.clear()
        self.words.update({w: i for w, i in ids.items() if len(w) <= self.LONGEST_REMEMBERED})
        return [ids[w] if i is None else i for w, i in zip(words, found)]

    def encode_array(self, texts: pa.Array) -> pa.Array:
        """Token ids of whole texts as little-endian unsigned 32-bit integers; a null text is empty.

        Texts are cut at spaces and each distinct word is looked up or encoded once. The ids of all
        words then lie side by side, in the order of the texts, and only need to be divided among them.
        A text in which white space touches a space, where tokens can cross, is cut elsewhere.
        """
        texts = pc.fill_null(texts.cast(pa.string()), "")
        if not len(texts):
            return pa.array([], pa.binary())
        split = pc.split_pattern(texts, " ")
        starts, words = split.offsets.to_numpy().astype(np.int64), split.flatten()
        starts -= starts[0]
        coded = words.dictionary_encode()
        word_ids = self._encode_words(coded.dictionary.to_pylist())
        firsts = words.take(pa.array(starts[:-1])).to_pylist()
        first_ids = self._encode_pieces(set(firsts))
        which = coded.indices.to_numpy().astype(np.int64)
        which[starts[:-1]] = len(word_ids) + np.arange(len(firsts))
        touching = np.array([not i for i in word_ids] + [not f or f[-1].isspace() for f in firsts])
        # A first word at whose edge white space stands matters only if another word follows.
        touching[len(word_ids):] &= np.diff(starts) > 1
        crossed = np.flatnonzero(np.maximum.reduceat(touching[which], starts[:-1]))
        joined = pa.array(word_ids + [first_ids[f] for f in firsts], pa.binary()).take(pa.array(which))
        ends = np.frombuffer(joined.buffers()[1], dtype=np.int32)[:len(joined) + 1][starts]
        ids = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(np.ascontiguousarray(ends)), joined.buffers()[2]])
        if not len(crossed):
            return ids
        again = []
        for text in texts.take(pa.array(crossed)).to_pylist():
            pieces = _CUT.split(text)
            again.append(b"".join(map(self._encode_pieces(set(pieces)).__getitem__, pieces)))
        order = np.arange(len(texts))
        order[crossed] = len(texts) + np.arange(len(crossed))
        return pa.concat_arrays([ids, pa.array(again, pa.binary())]).take(pa.array(order))

    def encode(self, text: str) -> bytes:
        return self.encode_array(pa.array([text]))[0].as_py()


class BytePairDecoder:
    """Decoder for the same vocabulary files."""

    def __init__(self, path: str):
        vocab, _, special = read_vocabulary(path)
        as_byte = {c: b for b, c in enumerate(byte_characters())}
        self.pieces = [b""] * (max([*vocab.values(), *special.values()]) + 1)
        for token, i in vocab.items():
            if token not in special:
                self.pieces[i] = bytes(as_byte[c] for c in token)
        for token, i in special.items():
            self.pieces[i] = token.encode()
        self.table = pa.array(self.pieces, pa.binary())

    def decode(self, ids: bytes) -> str:
        """The text of the given ids; bytes that are not UTF-8 become U+FFFD."""
        pieces = self.pieces
        return b"".join([pieces[i] for i in np.frombuffer(ids, dtype="<u4").tolist()]).decode("utf-8", "replace")

    def decode_array(self, ids: pa.Array) -> pa.Array:
        """``decode`` for many texts; null ids decode to the empty text."""
        ids = pc.fill_null(ids, b"")
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(ids).to_numpy(zero_copy_only=False).astype(np.int64))]) // 4
        numbers = np.frombuffer(b"".join(ids.to_pylist()), dtype="<u4")
        joined = self.table.take(pa.array(numbers))
        ends = np.frombuffer(joined.buffers()[1], dtype=np.int32)[:len(joined) + 1][ends]
        texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(np.ascontiguousarray(ends)), joined.buffers()[2]])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


def read_vocabulary(path: str) -> tuple[dict[str, int], list[tuple[str, str]], dict[str, int]]:
    """Token ids, merge rules in order and ids of special tokens."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
    return spec["model"]["vocab"], merges, {t["content"]: t["id"] for t in spec.get("added_tokens", [])}


def encoder(path: str) -> BytePairEncoder:
    """The encoder of a vocabulary file, loaded once per process."""
    return per_process(f"bpe-encoder:{path}", lambda: BytePairEncoder(path))


def decoder(path: str) -> BytePairDecoder:
    """The decoder of a vocabulary file, loaded once per process."""
    return per_process(f"bpe-decoder:{path}", lambda: BytePairDecoder(path))


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text", decoded: bool = False) -> DataFrame:
    """``docs`` with ``ids`` (binary, little-endian unsigned 32-bit integers) and ``n_tokens``.

    With ``decoded``, the ids are decoded again in the same pass into a column of that name,
    to prove the round trip. A null text counts as empty and has no ids. Strings of special
    tokens inside a text become those tokens. The vocabulary file must be readable on the workers.
    """
    def run(columns: dict[str, pa.Array]) -> dict:
        tool = encoder(tokenizer_path)
        ids = tool.encode_array(columns["text"])
        out = {"ids": ids, "n_tokens": pc.divide(pc.binary_length(ids), 4).cast(pa.int64())}
        if decoded:
            out["decoded"] = decoder(tokenizer_path).decode_array(ids)
        return out

    new = T.StructType().add("ids", T.BinaryType()).add("n_tokens", T.LongType())
    return with_columns_from_arrow(docs, {"text": text}, run, new.add("decoded", T.StringType()) if decoded else new)


def decode(rows: DataFrame, tokenizer_path: str, ids: str = "ids") -> DataFrame:
    """``rows`` with ``decoded``, the text of their ``ids``; null ids decode to the empty text."""
    def run(columns: dict[str, pa.Array]) -> dict:
        return {"decoded": decoder(tokenizer_path).decode_array(columns["ids"])}

    return with_columns_from_arrow(rows, {"ids": ids}, run, T.StructType().add("decoded", T.StringType()))
