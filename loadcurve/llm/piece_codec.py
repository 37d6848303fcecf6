"""Exact merge-type subword encoding and its inverse.

The vocabulary's encoding of a text is what merging the best-scored pair of
neighbours again and again leads to. That result is the only sequence of pieces whose
neighbours all stay apart when merged anew, so it can be searched for directly:
take the longest piece at each place, go back to a shorter one where two neighbours
don't fit, and remember in a bit field the places that can't be reached.

Pieces never join across the start of a word, so a text is encoded word by word, and a
word that occurs again costs a lookup.
"""

from __future__ import annotations

import codecs
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcurve.llm.text import distinct_spans, with_text_columns

SPACE = "▁"
# Words whose ids a worker keeps.
KEPT_WORDS = 300_000

codecs.register_error("one_mark_a_byte", lambda e: ("�" * (e.end - e.start), e.end))


@dataclass(frozen=True)
class Vocabulary:
    """Scores and ids of a merge-type model's pieces; small enough to travel with every task."""

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    begin: int
    end: int
    unknown: int

    @staticmethod
    def read(path: str) -> Vocabulary:
        """Read a model file that has byte pieces, adds a leading space and normalises nothing else."""
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            proto.ParseFromString(f.read())
        how = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or how.precompiled_charsmap or how.remove_extra_whitespaces or not how.add_dummy_prefix:
            raise ValueError(f"{path}: not a merge-type model without normalisation")
        model = SentencePieceProcessor(model_file=path)
        normal = {p.piece: (p.score, i) for i, p in enumerate(proto.pieces) if p.type == 1}
        if any(SPACE in p.lstrip(SPACE) or p.startswith(2 * SPACE) and p.strip(SPACE) for p in normal):
            raise ValueError(f"{path}: has pieces that join words")
        if any("\n" in p for p in normal):
            raise ValueError(f"{path}: has pieces that join lines")
        return Vocabulary(
            {p: s for p, (s, _) in normal.items()},
            {p: i for p, (_, i) in normal.items()},
            [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)],
            model.bos_id(),
            model.eos_id(),
            model.unk_id(),
        )


class Codec:
    """Encodes and decodes texts with a vocabulary, many at once. Id 0 stands for no piece."""

    def __init__(self, vocabulary: Vocabulary):
        v = self.vocabulary = vocabulary
        if 0 in v.ids.values():
            raise ValueError("id 0 must not be a piece")
        top = max([*v.ids.values(), *v.byte_ids, v.begin, v.end, v.unknown]) + 1
        self.words: dict[int, bytes] = {}
        self.texts = [""] * top
        self.shorter = np.zeros(top, np.int32)  # the longest piece that a piece starts with
        plain = [b""] * top
        self.pieces = ahocorasick.Automaton()
        for piece, i in v.ids.items():
            self.pieces.add_word(piece, i)
            self.texts[i] = piece
            self.shorter[i] = next((v.ids[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in v.ids), 0)
            plain[i] = piece.replace(SPACE, " ").encode()
        self.pieces.make_automaton()
        self.sizes = np.array([len(t) for t in self.texts])
        self.longest_run = max(len(p) for p in v.ids if not p.strip(SPACE))
        for b, i in enumerate(v.byte_ids):
            plain[i] = bytes([b])
        plain[v.unknown] = " ⁇ ".encode()
        self.plain = np.frombuffer(b"".join(plain), np.uint8)
        self.plain_sizes = np.array([len(b) for b in plain])
        self.plain_starts = np.cumsum(self.plain_sizes) - self.plain_sizes
        # Pairs of neighbours looked at before; a newer pair takes the place of an older one.
        self.pairs = np.full(1 << 20, -1, np.int64)
        self.apart = np.zeros(1 << 20, bool)

    def merged(self, text: str) -> list[str]:
        """Merge neighbours, the best score first and then the leftmost, until no two of them form a piece."""
        score, never = self.vocabulary.scores.get, -float("inf")
        parts = list(text)
        pairs = [score(a + b, never) for a, b in zip(parts, parts[1:], strict=False)]
        while pairs and (best := max(pairs)) > never:
            i = pairs.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = score(parts[i - 1] + parts[i], never)
            if i < len(pairs):
                pairs[i] = score(parts[i] + parts[i + 1], never)
        return parts

    def _fit(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Whether neighbours stay apart, and whole, when their text is merged anew (``one`` is 0 where there is none)."""
        pair = one.astype(np.int64) << 32 | two
        slot = (pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)
        fit = self.apart[slot]
        new = np.flatnonzero(self.pairs[slot] != pair)
        if len(new):
            asked, first, back = np.unique(pair[new], return_index=True, return_inverse=True)
            texts = [(self.texts[p >> 32], self.texts[p & 0xFFFFFFFF]) for p in asked.tolist()]
            found = np.array([self.merged(a + b) == ([a, b] if a else [b]) for a, b in texts])
            fit[new] = found[back]
            at = slot[new[first]]
            self.pairs[at] = asked
            self.apart[at] = found[np.searchsorted(asked, self.pairs[at])]
        return fit

    def search(self, text: str) -> np.ndarray:
        """The id of the piece that starts at each character of a text, 0 elsewhere and where no piece has the character.

        Where no piece lies across two characters nothing can merge, so the parts
        between such places are searched side by side.
        """
        found = np.fromiter(chain.from_iterable(self.pieces.iter(text)), np.int64).reshape(-1, 2)
        ends, ids = found[:, 0] + 1, found[:, 1]
        starts = ends - self.sizes[ids]
        longest = np.zeros(len(text) + 1, np.int32)
        longest[starts] = ids  # the matches come by their end, so the longest is the last
        inside = np.cumsum(np.bincount(starts + 1, minlength=len(text) + 2) - np.bincount(ends, minlength=len(text) + 2))
        edges = np.flatnonzero(inside[: len(text) + 1] == 0)
        chosen = np.zeros(len(text) + 1, np.int32)
        before = np.full(len(text) + 1, -1)  # where the piece that ends here starts; -1 at the start of a part
        failed = np.zeros(len(text) + 1, bool)
        at, stop = edges[:-1], edges[1:]
        at, stop = at[longest[at] > 0], stop[longest[at] > 0]
        piece = longest[at]
        while len(at):
            last = np.where(before[at] < 0, 0, chosen[before[at]])
            end = at + self.sizes[piece]
            good = (piece > 0) & ~failed[end]
            good[good] = self._fit(last[good], piece[good])
            chosen[at[good]] = piece[good]
            before[end[good & (end < stop)]] = at[good & (end < stop)]
            # No piece fits here: give up the place and try a shorter one before it.
            stuck = piece == 0
            failed[at[stuck]] = True
            back = before[at[stuck]]
            following = np.where(good, longest[end], self.shorter[piece])
            following[stuck] = self.shorter[chosen[back]]
            chosen[back] = 0
            at = np.where(good, end, at)
            at[stuck] = back
            going = at < stop
            at, stop, piece = at[going], stop[going], following[going]
        return chosen[:-1]

    def _add_words(self, hashes: list[int], words: list[str]) -> None:
        """Keep the packed ids of new words. Each may begin with spaces."""
        ids = self.vocabulary.ids
        # Only the last space can join a word; those before it merge among themselves, after all others.
        runs = [len(w) - len(w.lstrip(SPACE)) for w in words]
        cut = [w[r - 1 :] if r > 1 else w for w, r in zip(words, runs, strict=True)]
        chosen = self.search("\n".join(cut))
        used = np.flatnonzero(chosen)
        packed = chosen[used].astype("<u4").tobytes()
        ends = np.cumsum([len(w) + 1 for w in cut])
        covered = np.concatenate(([0], np.cumsum(self.sizes[chosen])))
        whole = (covered[ends - 1] - covered[np.concatenate(([0], ends[:-1]))] == np.diff(ends, prepend=0) - 1).tolist()
        bounds = (4 * np.searchsorted(used, np.concatenate(([0], ends)))).tolist()
        start = 0
        for k, word in enumerate(cut):
            if whole[k]:
                out = packed[bounds[k] : bounds[k + 1]]
            else:
                out, at = b"", 0
                while at < len(word):
                    i = int(chosen[start + at])
                    out += np.array([i] if i else [self.vocabulary.byte_ids[b] for b in word[at].encode()], "<u4").tobytes()
                    at += len(self.texts[i]) or 1
            start += len(word) + 1
            if runs[k] > 1:
                alone = out[:4] == ids[SPACE].to_bytes(4, "little")
                run = runs[k] - 1 + alone
                # Merging from the left fills whole runs first.
                full = max(0, run // self.longest_run - 2)
                parts = [SPACE * self.longest_run] * full + self.merged(SPACE * (run - full * self.longest_run))
                out = np.array([ids[p] for p in parts], "<u4").tobytes() + out[4 * alone :]
            self.words[hashes[k]] = out

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text (UTF-8) between begin and end, packed as little-endian 32-bit integers."""
        mark = SPACE.encode()
        texts = [b" " + t.replace(mark, b" ") if t else b"" for t in texts]
        data = np.frombuffer(b"".join(texts), np.uint8)
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        # A word starts at the first of its spaces; a line end stands alone.
        space, line = data == 32, data == 10
        first = np.ones(len(data), bool)
        first[1:] = line[1:] | line[:-1] | (space[1:] & ~space[:-1])
        doc_ends = np.cumsum([len(t) for t in texts])
        first[doc_ends[doc_ends < len(data)]] = True
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        hashes, where, which = distinct_spans(data, starts, ends)
        hashes = hashes.tolist()
        new = [k for k, h in enumerate(hashes) if h not in self.words]
        if new:
            spans = zip(starts[where[new]].tolist(), ends[where[new]].tolist(), strict=True)
            raw = data.tobytes()
            self._add_words([hashes[k] for k in new], [raw[a:b].decode("utf-8", "replace").replace(" ", SPACE) for a, b in spans])
        known = [self.words[h] for h in hashes]
        begin, end = (i.to_bytes(4, "little") for i in (self.vocabulary.begin, self.vocabulary.end))
        which = which.tolist()
        bounds = [0, *np.searchsorted(starts, doc_ends).tolist()]
        return [begin + b"".join([known[i] for i in which[a:b]]) + end for a, b in zip(bounds, bounds[1:], strict=False)]

    def decode(self, ids: bytes) -> str:
        """The text of packed ids: control ids vanish, bytes that form no character become U+FFFD, the added space goes."""
        v = self.vocabulary
        found = np.frombuffer(ids, "<u4")
        control = np.flatnonzero((found == v.begin) | (found == v.end))
        sizes = self.plain_sizes[found]
        ends = np.cumsum(sizes)
        data = self.plain[np.arange(sizes.sum()) + np.repeat(self.plain_starts[found] - ends + sizes, sizes)].tobytes()
        cuts = [0, *ends[control].tolist(), len(data)]
        text = "".join(data[a:b].decode("utf-8", "one_mark_a_byte") for a, b in zip(cuts, cuts[1:], strict=False))
        first = next((int(i) for i in found if i not in (v.begin, v.end)), v.begin)
        return text[1:] if text.startswith(" ") and self.sizes[first] else text


# One codec for each vocabulary in a worker, so that its words outlive a task.
_codecs: dict[int, Codec] = {}


def codec_of(vocabulary: Vocabulary) -> Codec:
    """The process's codec for a vocabulary."""
    key = hash((len(vocabulary.ids), vocabulary.begin, vocabulary.end, *list(vocabulary.scores.items())))
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(vocabulary)
    return _codecs[key]


def with_ids(docs: DataFrame, vocabulary: Vocabulary, keep: list[str], text_col: str = "text", decode: bool = False) -> DataFrame:
    """``docs``'s ``keep`` columns and ``ids``, the packed ids of every whole text (null counts as empty).

    With ``decode`` also ``decoded``, the text that the ids give back.
    """

    def make(texts: list[bytes]) -> dict[str, list]:
        codec = codec_of(vocabulary)
        out = {"ids": codec.encode(texts)}
        return out | {"decoded": [codec.decode(i) for i in out["ids"]]} if decode else out

    added = T.StructType().add("ids", "binary")
    return with_text_columns(docs, [text_col], added.add("decoded", "string") if decode else added, make, keep)


def id_count(ids: str = "ids") -> Column:
    """Column with the number of ids in a packed column."""
    return (F.octet_length(ids) / 4).cast("long")
