"""Byte-pair encoding of whole texts with a published vocabulary, and decoding.

The words of a partition's texts are encoded together and each different word once. In each turn every
word merges its own best pair of neighbouring symbols. Long words, which would take many turns, go on by
an index from every pair that the vocabulary can merge to all its positions. There pairs are
applied in the order of their rank; a merge only touches its neighbours, whose new pairs join the
index. This gives what merging the best pair of each word again and again would give.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.texts import Known, gathered, span_hashes, spaced_words, text_slices, with_text_columns, word_spans
from quarry.sources.tables import read_table

GROUP_BYTES = 1 << 22
TURNS = 24  # words that need more merges go on by an index
END, SPECIAL = "\n", "\v"


def byte_letters() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def _every_second(touching: np.ndarray) -> np.ndarray | slice:
    """Which pairs to merge where one may touch the one before: in a run of one symbol, every second from the left."""
    if not touching.any():
        return slice(None)
    places = np.arange(len(touching) + 1)
    return (places - np.maximum.accumulate(np.where(np.append(False, touching), 0, places))) % 2 == 0


class Vocabulary:
    """Merges, split pattern and special tokens of a tokenizer file whose words end in a suffix."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        ids, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = regex.compile(f"{pattern}|{END}|{SPECIAL}\\t+")
        self.tokens = np.full(1 + max([*ids.values(), *self.special.values()]), "", object)
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        letters = byte_letters()
        self.inner = np.array([ids[c] for c in letters], np.int32)
        self.last = np.array([ids[c + suffix] for c in letters], np.int32)
        left, right = np.array([[ids[a], ids[b]] for a, b in spec["model"]["merges"]], np.int64).T
        self.merged = np.array([ids[a + b] for a, b in spec["model"]["merges"]], np.int32)
        keys = left << 32 | right
        self.rank_order = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank_order]
        self.known = Known()

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; the number of merges where there is none."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank_order[at], len(self.keys))

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``ids, bounds`` of different pieces of text, none empty."""
        raw = [p.encode() for p in pieces]
        bounds = np.concatenate([[0], np.cumsum([len(r) for r in raw])]).astype(np.int64)
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols, last = self.inner[data], np.zeros(len(data), bool)
        last[bounds[1:] - 1] = True
        symbols[last] = self.last[data[last]]
        alive, place = np.zeros(len(data), bool), np.arange(len(data), dtype=np.int32)
        ids, none = symbols.copy(), len(self.keys)
        rank = np.append(self.ranks(symbols[:-1], symbols[1:]), none)[: len(data)]
        rank[last] = none
        for _ in range(TURNS):
            if not len(symbols):
                break
            ends = np.flatnonzero(last)
            sizes = np.diff(ends, prepend=-1)
            best = np.repeat(np.minimum.reduceat(rank, ends + 1 - sizes), sizes)
            at = np.flatnonzero((rank == best) & (best < none))
            at = at[_every_second(at[1:] == at[:-1] + 1)]
            symbols[at], last[at] = self.merged[rank[at]], last[at + 1]
            stay = best < none
            ids[place[~stay]], alive[place[~stay]] = symbols[~stay], True
            stay[at + 1] = False
            at = (np.cumsum(stay) - 1)[at]
            symbols, last, rank, place = symbols[stay], last[stay], rank[stay], place[stay]
            at = np.concatenate([at, at[at > 0] - 1])
            rank[at] = none
            at = at[~last[at]]
            rank[at] = self.ranks(symbols[at], symbols[at + 1])
        if len(symbols):
            rest = self._merge_by_index(symbols, np.concatenate([[0], np.flatnonzero(last) + 1]))
            ids[place], alive[place] = rest, rest >= 0
        return ids[alive], np.concatenate([[0], np.cumsum(alive)])[bounds]

    def _merge_by_index(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The symbols of different pieces after all merges; -1 for those that became part of the one before."""
        n, end = len(symbols), bounds[1:] - 1
        symbols = np.append(symbols, np.int32(-1))
        following, before = np.arange(1, n + 2), np.arange(-1, n)
        following[end], before[bounds[:-1]] = n, n  # n: no neighbour
        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def note(at: np.ndarray) -> None:
            at = at[following[at] < n]
            rank = self.ranks(symbols[at], symbols[following[at]])
            known = rank < len(self.keys)
            at, rank = at[known], rank[known]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            for r, positions in zip(rank[np.concatenate([[0], cuts])].tolist() if len(rank) else [], np.split(at, cuts)):
                if r not in index:
                    index[r] = []
                    heapq.heappush(waiting, r)
                index[r].append(positions)

        note(np.arange(n))
        while waiting:
            rank = heapq.heappop(waiting)
            at = np.sort(np.concatenate(index.pop(rank)))
            at = at[(symbols[at] >= 0) & (following[at] < n) & np.append(at[1:] != at[:-1], True)]
            at = at[self.ranks(symbols[at], symbols[following[at]]) == rank]
            at = at[_every_second(at[1:] == following[at[:-1]])]
            gone = following[at]
            symbols[at], symbols[gone] = self.merged[rank], -1
            following[at] = following[gone]
            rest = following[at] < n
            before[following[at[rest]]] = at[rest]
            left = before[at]
            note(np.concatenate([left[left < n], at]))
        return symbols[:n]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``ids, bounds`` of texts without white space."""
        text = END.join([*words, ""])
        for k, token in enumerate(self.special):
            text = text.replace(token, SPECIAL + "\t" * (k + 1))
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()  # case without regard to neighbours
        found = self.pieces.findall(text)
        place: dict[str, int] = {}
        at = np.fromiter((place.setdefault(p, len(place)) for p in found), np.int64, len(found))
        ids, bounds = self.encode_pieces(list(place))
        marks = [(place[END], [])] if END in place else []
        marks += [(place[m], [i]) for k, i in enumerate(self.special.values()) if (m := SPECIAL + "\t" * (k + 1)) in place]
        sizes = np.diff(bounds)
        keep = np.ones(len(ids), bool)
        for p, own in marks:
            keep[bounds[p] + len(own) : bounds[p + 1]] = False
            ids[bounds[p] : bounds[p] + len(own)] = own
            sizes[p] = len(own)
        ids, bounds = ids[keep], np.concatenate([[0], np.cumsum(sizes)])
        ends = np.flatnonzero(at == place.get(END, -1))
        ids, bounds = gathered(ids, bounds, at)
        return ids, np.concatenate([[0], bounds[ends]])

    def encode_by_word(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``ids, bounds, first`` of texts given as bytes and offsets: the ids of each word between ASCII
        white space, and the first word of each text."""
        starts, lengths = word_spans(data, offsets, spaced_words())
        return *self.encode_spans(data, starts, lengths, span_hashes(data, starts, lengths)), np.searchsorted(starts, offsets)

    def encode_spans(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``ids, bounds`` of stretches of ``data`` without white space, given with their ``span_hashes``."""
        hashes, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        raw = data.tobytes()

        def make(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            at = first[new]
            return self.encode_words([raw[a : a + n].decode("utf-8", "replace") for a, n in zip(starts[at].tolist(), lengths[at].tolist())])

        return gathered(*self.known.get(hashes, make), word)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``ids, bounds`` of whole texts; null and empty texts have none."""
        made, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for _, _, data, offsets in text_slices(column, GROUP_BYTES):
            ids, bounds, first = self.encode_by_word(data, offsets)
            made.append(ids)
            sizes.append(np.diff(bounds[first]))
        return np.concatenate(made), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])

    def decode(self, ids: np.ndarray) -> str:
        """The text of a document's ids as such vocabularies give it: tokens with a space between them."""
        return " ".join(self.tokens[ids].tolist())


@lru_cache(maxsize=1)
def vocabulary(definition: str) -> Vocabulary:
    """The vocabulary of a tokenizer file, one for each worker process: its known words serve all tasks."""
    return Vocabulary(definition)


def default_tokenizer(name: str) -> str:
    """The definition of a tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def with_tokens(docs: DataFrame, definition: str, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the column ``tokens``: the ids of the whole ``text``, empty for null and empty texts.

    ``definition`` is the text of a tokenizer file. Special tokens in a text get their own ids, and
    none are added. ``keep`` names the columns that stay (default: all).
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        ids, bounds = vocabulary(definition).encode(column)
        return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))]

    return with_text_columns(docs, compute, "tokens array<int>", keep=keep)


def with_decoded(tokens: DataFrame, definition: str, keep: list[str] | None = None) -> DataFrame:
    """``tokens`` with the column ``decoded``: the text of its ``tokens``; null and no ids give an empty text."""

    def compute(column: pa.Array) -> list[pa.Array]:
        known = vocabulary(definition)
        return [pa.array([known.decode(np.asarray(ids.values)) if ids.is_valid else "" for ids in column], pa.string())]

    return with_text_columns(tokens, compute, "decoded string", ["tokens"], keep)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number and fingerprints of every document's ids and of the text decoded from them."""
    definition = default_tokenizer("word_bpe_49k.json")

    def compute(column: pa.Array) -> list[pa.Array]:
        known = vocabulary(definition)
        ids, bounds = known.encode(column)
        numbers = np.array([str(i) for i in range(len(known.tokens))], object)
        digests = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            own = ids[a:b]
            digests.append([hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(numbers[own].tolist()), known.decode(own))])
        return [pa.array(np.diff(bounds), pa.int64()), pa.array([d[0] for d in digests], pa.string()), pa.array([d[1] for d in digests], pa.string())]

    return with_text_columns(read_table(spark, root, "documents"), compute, "n_tokens long, ids_sha256 string, decoded_sha256 string", keep=["doc_id"])
