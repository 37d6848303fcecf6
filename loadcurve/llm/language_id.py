"""Language identification by unigram pieces, summed over all segmentations.

The pieces are those of a fixed public vocabulary. Each language has a
probability for every piece; the probability of a word is the sum over all ways to cut
it into pieces, which a forward pass computes. A text's score for a language is the
mean posterior probability over its words: its share of the text, which a quotation
in another language lowers but does not turn over. The piece probabilities are fitted by
expectation maximisation on a bounded sample of labelled documents.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcurve.llm.text import distinct_spans, with_text_columns, word_spans

# Labelled documents read for each language, on average where there are more, and the longest passage taken of one (code points).
SAMPLE_DOCS = 200
SAMPLE_CHARS = 20_000
ROUNDS = 3
# Characters in a piece and in a word at most; a longer word counts as several.
LONGEST_PIECE, LONGEST_WORD = 8, 24
UNKNOWN = "und"
START = "▁"

_ASCII = bytes(range(128))
_ASCII_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
_SLOTS = 20


def piece_vocabulary(tokenizer_dir: str) -> list[str]:
    """The lower-case letter pieces of the public vocabulary ``piece_bpe_32k.model`` in a folder; a word begins with ``▁``."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if len(p) <= LONGEST_PIECE and p.lstrip("▁").isalpha() and "▁" not in p[1:])


def letters_only(text: bytes) -> bytes:
    """The text in lower case with a space for everything that is no letter."""
    # ASCII characters first: that leaves few texts, and short ones, for the slower pattern.
    text = text.decode("utf-8", "replace").lower().encode().translate(_ASCII_LETTERS)
    if not text.isascii():
        strange = text.translate(None, _ASCII).decode()
        if not strange.isalpha():
            text = text.decode().translate({ord(c): " " for c in set(strange) if not c.isalpha()}).encode()
    return text


class Lattice:
    """Finds the pieces at every place of many words at once. Piece 0 is a character that is no piece; 1 is none."""

    def __init__(self, pieces: list[str]):
        self.size = len(pieces) + 2
        self.slots = np.zeros((2, 1 << _SLOTS), np.int64)
        self.hashes = np.zeros(self.size, np.uint64)
        for i, piece in enumerate(pieces, 2):
            h = self._steps(np.array([[ord(c) for c in piece]], np.uint32))[-1][0]
            self.hashes[i] = h[0]
            # A second table takes the few pieces whose slot is taken.
            for table, slot in zip(self.slots, self._slots(h), strict=True):
                if not table[slot[0]]:
                    table[slot[0]] = i
                    break

    @staticmethod
    def _slots(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = h * np.uint64(0xD6E8FEB86659FD93)
        return (mixed >> np.uint64(64 - _SLOTS)).astype(np.int64), (mixed >> np.uint64(20) & np.uint64((1 << _SLOTS) - 1)).astype(np.int64)

    @staticmethod
    def _steps(points: np.ndarray) -> list[np.ndarray]:
        """Hashes of all substrings of 1, 2, ... characters (a row for each word)."""
        points = points.astype(np.uint64) + np.uint64(1)
        out = [points * np.uint64(0x9E3779B97F4A7C15)]
        for size in range(1, min(LONGEST_PIECE, points.shape[1])):
            h = out[-1][:, :-1]
            out.append((h ^ (h >> np.uint64(29)) ^ points[:, size:]) * np.uint64(0x9E3779B97F4A7C15))
        return out

    def find(self, points: np.ndarray) -> list[np.ndarray]:
        """For 1, 2, ... characters: the piece at each place of words of one length."""
        out = []
        for h in self._steps(points):
            one, two = (table[slot] for table, slot in zip(self.slots, self._slots(h), strict=True))
            none = np.where(len(out) == 0, 0, 1)
            out.append(np.where((self.hashes[one] == h) & (one > 0), one, np.where((self.hashes[two] == h) & (two > 0), two, none)))
        return out


def by_length(words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Positions and code points of the words of each length."""
    lengths = np.array([len(w) for w in words])
    points = np.array(words).view(np.uint32).reshape(len(words), -1) if len(words) else np.zeros((0, 1), np.uint32)
    return [(at := np.flatnonzero(lengths == n), points[at, :n]) for n in np.unique(lengths)]


def forward(found: list[np.ndarray], probabilities: np.ndarray) -> np.ndarray:
    """For every word and prefix length: the probability of the prefix in each language, over all its segmentations."""
    words, length = found[0].shape
    total = np.zeros((length + 1, words, probabilities.shape[1]))
    total[0] = 1
    for end in range(1, length + 1):
        for size in range(1, min(end, len(found)) + 1):
            total[end] += total[end - size] * probabilities[found[size - 1][:, end - size]]
    return total


def fitted(lattice: Lattice, words: dict[str, int], rounds: int = ROUNDS) -> np.ndarray:
    """Piece probabilities of one language from its words and their counts, by expectation maximisation."""
    parts: dict[str, int] = {}
    for word, n in words.items():
        for part in word_parts(word):
            parts[part] = parts.get(part, 0) + n
    groups = [(lattice.find(points), at) for at, points in by_length(list(parts))]
    counts = np.array(list(parts.values()), float)
    p = np.full((lattice.size, 1), 1 / lattice.size)
    p[1] = 0
    for _ in range(rounds):
        expected = np.full(lattice.size, 0.01)
        for found, at in groups:
            length = found[0].shape[1]
            before = forward(found, p)[:, :, 0]
            after = np.zeros_like(before)
            after[length] = 1
            for start in range(length - 1, -1, -1):
                for size in range(1, min(length - start, len(found)) + 1):
                    ids = found[size - 1][:, start]
                    after[start] += p[ids, 0] * after[start + size]
            weight = counts[at] / before[length]
            for start in range(length):
                for size in range(1, min(length - start, len(found)) + 1):
                    ids = found[size - 1][:, start]
                    expected += np.bincount(ids, before[start] * p[ids, 0] * after[start + size] * weight, lattice.size)
        expected[1] = 0
        p = (expected / expected.sum())[:, None]
    return p[:, 0]


def word_parts(word: str) -> list[str]:
    """The word as it is cut into pieces: marked as a beginning, and a long one in several parts."""
    return [START + word[i : i + LONGEST_WORD] for i in range(0, len(word), LONGEST_WORD)]


@dataclass
class LanguageModel:
    """Languages, the vocabulary's lattice and the piece probabilities (a column for each language)."""

    languages: list[str]
    lattice: Lattice
    probabilities: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language; a long word counts as several."""
        parts = [part for w in words for part in word_parts(w)]
        scores = np.empty((len(parts), len(self.languages)))
        for at, points in by_length(parts):
            scores[at] = np.log(forward(self.lattice.find(points), self.probabilities)[-1] + 1e-300)
        counts = np.array([-(-len(w) // LONGEST_WORD) for w in words])
        return np.add.reduceat(scores, np.cumsum(counts) - counts) if len(words) < len(parts) else scores

    def predict(self, texts: list[bytes]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its share of the text; a word that occurs again is scored once."""
        texts = [letters_only(t) + b" " for t in texts]
        raw = b"".join(texts)
        data = np.frombuffer(raw, np.uint8)
        starts, ends = word_spans(data)
        if not len(starts) or not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        _, first, which = distinct_spans(data, starts, ends)
        words = [raw[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        scores = np.concatenate([self.word_scores(words[i : i + 20_000]) for i in range(0, len(words), 20_000)])
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        scores /= scores.sum(axis=1, keepdims=True)
        sums = np.zeros((len(which) + 1, len(self.languages)))
        np.cumsum(scores[which], axis=0, out=sums[1:])
        bounds = np.searchsorted(starts, np.cumsum([0, *map(len, texts)]))
        shares = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(1, np.diff(bounds))[:, None]
        sure = np.clip(shares.max(axis=1), 0, 1)
        empty = bounds[1:] == bounds[:-1]
        names = np.where(empty, UNKNOWN, np.array(self.languages)[shares.argmax(axis=1)])
        return names.tolist(), np.where(empty, 0.0, sure).tolist()


def fit_languages(labelled: DataFrame, pieces: list[str], text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """A model of the languages named in ``lang_col``, from a bounded sample of ``labelled``.

    The sample has about ``SAMPLE_DOCS`` documents of each language, drawn at random; of one longer
    than ``SAMPLE_CHARS`` characters it has a passage of that length from a random place.
    Null texts and labels are passed over.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL")
    rows = rows.where(F.length("text") > 0)
    sizes = dict(rows.groupBy("lang").count().collect())
    chance = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, SAMPLE_DOCS / n)]) if sizes else None
    words: dict[str, dict[str, int]] = {lang: {} for lang in sorted(sizes)}
    start = 1 + F.floor(F.rand(4) * (F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1)).cast("int")
    passage = F.substring("text", start, SAMPLE_CHARS)
    for lang, text in rows.where(F.rand(3) < chance[F.col("lang")]).select("lang", passage).collect() if sizes else []:
        for w in letters_only(text.encode()).decode().split():
            words[lang][w] = words[lang].get(w, 0) + 1
    words = {lang: counts for lang, counts in words.items() if counts}
    lattice = Lattice(pieces)
    columns = [fitted(lattice, counts) for counts in words.values()]
    return LanguageModel(list(words), lattice, np.column_stack(columns) if columns else np.zeros((lattice.size, 0)))


def with_language(docs: DataFrame, model: LanguageModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """``docs``'s ``keep`` columns with ``lang_pred`` and ``score`` (its share of the text, 0 to 1) for every whole text.

    A null text, or one without a letter, is ``und`` with score 0, as is every text when the model knows no language.
    """
    added = T.StructType().add("lang_pred", "string").add("score", "double")
    return with_text_columns(docs, [text_col], added, lambda texts: dict(zip(("lang_pred", "score"), model.predict(texts), strict=True)), keep)
