"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a word's bytes in both directions and gives every byte position
a probability for each language; a document's probabilities are the mean over
all its positions. It is trained here in numpy, by backpropagation through time,
on a bounded sample of labelled documents. Each worker labels a word once and
remembers the sum over its positions, so long texts cost little more than their
distinct words, and every position of every text counts.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewrec.llm.common import per_process, with_columns_from_arrow

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 300
SAMPLE_WORDS = 20_000
LONGEST_WORD = 48


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class ByteNetwork:
    """Weights: for each direction byte inputs ``E``, recurrence ``U`` and its bias ``c``; outputs ``V`` and ``b``."""

    languages: list[str]
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def new(cls, languages: list[str], hidden: int, rng: np.random.Generator) -> ByteNetwork:
        w = {"b": np.zeros(len(languages)), "V": rng.normal(0, 0.2, (2 * hidden, len(languages)))}
        for way in "fb":
            w |= {f"E{way}": rng.normal(0, 0.3, (256, 3 * hidden)), f"c{way}": np.zeros(hidden),
                  f"U{way}": rng.normal(0, hidden**-0.5, (hidden, 3 * hidden))}
        return cls(languages, {k: v.astype(np.float32) for k, v in w.items()})

    def _read(self, letters: np.ndarray, way: str, steps: list | None = None) -> np.ndarray:
        """States (position, word, hidden) after each byte of words of one length."""
        E, U, c = (self.weights[k + way] for k in "EUc")
        n, state, out = len(c), np.zeros((len(letters), len(c)), dtype=np.float32), []
        for at in range(letters.shape[1]):
            given, kept = E[letters[:, at]], state @ U
            gates = _sigmoid(given[:, :2 * n] + kept[:, :2 * n])
            update, reset, memory = gates[:, :n], gates[:, n:], kept[:, 2 * n:] + c
            new = np.tanh(given[:, 2 * n:] + reset * memory)
            if steps is not None:
                steps.append((state, update, reset, memory, new))
            state = new + update * (state - new)
            out.append(state)
        return np.stack(out)

    def probabilities(self, letters: np.ndarray, steps: dict | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(position, word, language) probabilities and the states they come from."""
        forward = self._read(letters, "f", None if steps is None else steps["f"])
        backward = self._read(letters[:, ::-1], "b", None if steps is None else steps["b"])[::-1]
        states = np.concatenate([forward, backward], axis=2)
        scores = states @ self.weights["V"] + self.weights["b"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True), states

    def gradients(self, letters: np.ndarray, language: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all positions, backwards through time."""
        steps = {"f": [], "b": []}
        error, states = self.probabilities(letters, steps)
        error[:, np.arange(len(letters)), language] -= 1
        error /= letters.size
        out = {"V": np.einsum("twh,twl->hl", states, error), "b": error.sum(axis=(0, 1))}
        into = error @ self.weights["V"].T
        n = into.shape[2] // 2
        for way, blame, read in (("f", into[..., :n], letters), ("b", into[::-1, :, n:], letters[:, ::-1])):
            U, carried = self.weights["U" + way], 0
            dU, dE, dc = np.zeros_like(U), np.zeros_like(self.weights["E" + way]), np.zeros(n, dtype=np.float32)
            for at in range(letters.shape[1] - 1, -1, -1):
                before, update, reset, memory, new = steps[way][at]
                state = blame[at] + carried
                d_new = state * (1 - update) * (1 - new**2)
                d_update = state * (before - new) * update * (1 - update)
                d_reset = d_new * memory * reset * (1 - reset)
                kept = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                dU += before.T @ kept
                dc += (d_new * reset).sum(axis=0)
                np.add.at(dE, read[:, at], np.concatenate([d_update, d_reset, d_new], axis=1))
                carried = state * update + kept @ U.T
            out |= {"U" + way: dU, "E" + way: dE, "c" + way: dc}
        return out


def train(words: list[tuple[str, str]], hidden: int = 16, steps: int = 1_500, batch: int = 256, seed: int = 3) -> ByteNetwork:
    """Fit a network to (word, language) pairs with Adam, on batches of words of one length."""
    rng = np.random.default_rng(seed)
    languages = sorted({language for _, language in words})
    net = ByteNetwork.new(languages, hidden, rng)
    if not words:
        return net
    by_length: dict[int, list[tuple[bytes, int]]] = {}
    for word, language in words:
        for part in _parts(word.encode()):
            by_length.setdefault(len(part), []).append((part, languages.index(language)))
    lengths = sorted(by_length)
    letters = {n: np.frombuffer(b"".join(w for w, _ in by_length[n]), dtype=np.uint8).reshape(-1, n) for n in lengths}
    labels = {n: np.array([i for _, i in by_length[n]]) for n in lengths}
    often = np.array([letters[n].size for n in lengths], dtype=float)
    mean = {k: np.zeros_like(v) for k, v in net.weights.items()}
    spread = {k: np.zeros_like(v) for k, v in net.weights.items()}
    for step in range(1, steps + 1):
        n = lengths[rng.choice(len(lengths), p=often / often.sum())]
        chosen = rng.integers(0, len(labels[n]), batch)
        rate = 0.01 * min(1, 2 * (1 - step / (steps + 1)))
        for k, g in net.gradients(letters[n][chosen], labels[n][chosen]).items():
            mean[k] += 0.1 * (g - mean[k])
            spread[k] += 0.001 * (g * g - spread[k])
            net.weights[k] -= (rate * mean[k] / (1 - 0.9**step) / (np.sqrt(spread[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return net


def _parts(word: bytes) -> list[bytes]:
    """A word in runs of at most ``LONGEST_WORD`` bytes, for scripts without spaces."""
    return [word[i:i + LONGEST_WORD] for i in range(0, len(word), LONGEST_WORD)]


class Labeller:
    """Labels texts with a network, remembering each word's sum of position probabilities."""

    #: Most words remembered between batches, and the bytes of the longest of them: together they bound the memory.
    REMEMBERED_WORDS = 250_000
    LONGEST_REMEMBERED = 80

    def __init__(self, net: ByteNetwork):
        self.net = net
        self._forget()

    def _forget(self) -> None:
        self.place: dict[bytes, int] = {}
        self.sums = np.zeros((0, len(self.net.languages) + 1), dtype=np.float32)

    def _learn(self, words: list[bytes]) -> None:
        by_length: dict[int, list[tuple[bytes, int]]] = {}
        for i, word in enumerate(words):
            for part in _parts(word):
                by_length.setdefault(len(part), []).append((part, i))
        sums = np.zeros((len(words), self.sums.shape[1]), dtype=np.float32)
        for size, parts in by_length.items():
            for start in range(0, len(parts), 4096):
                run = parts[start:start + 4096]
                letters = np.frombuffer(b"".join(p for p, _ in run), dtype=np.uint8).reshape(-1, size)
                owner = np.array([i for _, i in run])
                np.add.at(sums, owner, np.pad(self.net.probabilities(letters)[0].sum(axis=0), ((0, 0), (0, 1)), constant_values=size))
        self.place.update(zip(words, range(len(self.sums), len(self.sums) + len(words))))
        self.sums = np.concatenate([self.sums, sums])

    def label(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Most probable language and its mean probability over all positions of each text."""
        if not self.net.languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        cut = [text.encode().split() for text in texts]
        if len(self.sums) > self.REMEMBERED_WORDS:
            self._forget()
        if new := list(set().union(*cut).difference(self.place)):
            self._learn(new)
        languages, scores = [], []
        for text, words in zip(texts, cut):
            if not any(map(str.isalpha, text)):
                languages.append(UNDETERMINED)
                scores.append(0.0)
                continue
            total = self.sums[list(map(self.place.__getitem__, words))].sum(axis=0, dtype=np.float64)
            best = int(total[:-1].argmax())
            languages.append(self.net.languages[best])
            scores.append(float(min(1.0, total[best] / total[-1])))
        for word in new:
            if len(word) > self.LONGEST_REMEMBERED:
                del self.place[word]
        return languages, scores


def held_out(id: str) -> Column:
    """Whether a document is kept from training: a quarter of them, by its id's checksum."""
    return F.coalesce(F.pmod(F.crc32(F.col(id).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def train_on(docs: DataFrame, id: str = "doc_id", text: str = "text", language: str = "lang") -> ByteNetwork:
    """A network fitted to labelled documents that are not held out.

    At most ``SAMPLE_DOCUMENTS`` documents and ``SAMPLE_WORDS`` words for each language take part,
    chosen by hash. The number of languages is taken to be small. Without any labelled
    document the network knows no language.
    """
    usable = docs.where(~held_out(id) & F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}"))
    by_hash = Window.partitionBy("language").orderBy(F.xxhash64("id"), "id")
    chosen = usable.select(F.col(id).alias("id"), F.col(language).alias("language")).withColumn(
        "n", F.row_number().over(by_hash)).where(F.col("n") <= SAMPLE_DOCUMENTS).select(F.col("id").alias("chosen"), "language")
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    words = texts.join(F.broadcast(chosen), F.col("id") == F.col("chosen")).select(
        "language", "chosen", F.posexplode(F.split(F.trim("text"), r"[\x20\x09-\x0D]+")).alias("at", "word")).where("word <> ''")
    order = Window.partitionBy("language").orderBy(F.xxhash64("chosen", "at"), "chosen", "at")
    sample = words.withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_WORDS).orderBy("language", "n")
    return train([(r["word"], r["language"]) for r in sample.select("word", "language").collect()])


def with_language(docs: DataFrame, net: ByteNetwork, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the text alone.

    A null text and one without any letter are undetermined, with score 0. So is every
    text if the network knows no language. Columns of ``docs`` with these names are replaced.
    """
    name = "language:" + hashlib.sha256(b"".join(w.tobytes() for w in net.weights.values())).hexdigest()

    def run(columns: dict[str, pa.Array]) -> dict:
        labeller = per_process(name, lambda: Labeller(net))
        languages, scores = labeller.label([t or "" for t in columns["text"].to_pylist()])
        return {"lang_pred": languages, "score": scores}

    return with_columns_from_arrow(docs, {"text": text}, run, T.StructType().add("lang_pred", T.StringType()).add("score", T.DoubleType()))
