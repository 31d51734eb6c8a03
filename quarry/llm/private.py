"""Personal data in whole texts: mail and network addresses, card and phone numbers.

Patterns find what is written in full. A skip-chain conditional random field adds what is not, such as
a phone number without its country code. It looks at the tokens with a digit or an ``@``. Neighbours
form chains, and each token is also linked to the one before that repeats it or its letters and
digits, however far away, so that a number recognised once is recognised again. The field learns from
the patterns' own finds in a sample of the texts. Messages pass along all links of a document until
they settle.
"""

from __future__ import annotations

import re
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.samples import about, descent
from quarry.llm.texts import with_text_columns
from quarry.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: The field learns from about so many texts with a digit or an @, and from at most so many tokens of each.
FIT_TEXTS = 5_000
FIT_TOKENS = 200
FEATURES = 1 << 14
ROUNDS = 50
#: How much a token of which nothing is known speaks for no data rather than for one of the kinds.
UNKNOWN = 5.0
SPAN = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"

# A lookbehind keeps each pattern from starting again inside a run that it has already refused.
AFTER_AT = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"(?<![^\x20\x09-\x0D])[^0-9@\x20\x09-\x0D]*+[0-9@][^\x20\x09-\x0D]*+")
BEFORE_AT = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
OUTER = ".,;:!?\"'<>"


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``kind, start, end`` of all that the patterns find, by kind and start; kinds as numbered in ``KINDS``."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in BEFORE_AT:
            start -= 1
        rest = AFTER_AT.match(text, at) if start < at else None
        if rest:
            found.append((0, start, rest.end()))
        done = rest.end() if rest else at + 1
        at = text.find("@", done)
    found += [(1, *m.span()) for m in IP.finditer(text) if all(int(p.lstrip("0")[:4] or 0) <= 255 for p in m.groups())]
    found += [(2, *m.span()) for m in CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _shape(token: str) -> str:
    return re.sub("[^\x00-\x7f]|[A-Za-z]+", "a", re.sub("[0-9]", "9", token[:60]))


class Tokens(NamedTuple):
    """The tokens with a digit or an @ of several texts, one text after the other."""

    bounds: np.ndarray  # first token of each text, and the number of tokens at the end
    spans: np.ndarray  # start and end of each token in its text
    features: np.ndarray  # places in the weight table, 0 for those that a token lacks
    links: np.ndarray  # two tokens and 0 for neighbours, 1 for a repetition


def tokens_of(texts: list[str], most: int | None = None) -> Tokens:
    """``most`` bounds the tokens of each text."""
    sizes, spans, features, links = [0], [], [], []
    for text in texts:
        first, seen, shapes, joined = len(spans), {}, [], []
        for m in TOKEN.finditer(text):
            if most is not None and len(shapes) == most:
                break
            token = m[0].strip(OUTER) or m[0]
            start = m.start() + m[0].index(token)
            joined.append(len(shapes) > 0 and start - spans[-1][1] < 8 and not text[spans[-1][1] : start].strip(OUTER + " \t"))
            spans.append((start, start + len(token)))
            shapes.append(_shape(token))
            here = len(spans) - 1
            if joined[-1]:
                links.append((here - 1, here, 0))
            key = re.sub("[^0-9a-z]", "", token.split("@")[0].lower())
            if len(key) > 3:
                if key in seen:
                    links.append((seen[key], here, 1))
                seen[key] = here
        for i, shape in enumerate(shapes):
            a, b = spans[first + i]
            own = _digits(text[a : min(b, a + 60)])
            before = shapes[i - 1] if joined[i] else ""
            after = shapes[i + 1] if i + 1 < len(shapes) and joined[i + 1] else ""
            mixed = "" if shape == "9" * len(shape) else re.sub("9+", "9", shape)
            told = (shape, mixed and f"mixed {mixed}", before and f"after {before}", after and f"before {after}", "@" * ("@" in shape), f"sum {passes_luhn(own)}" * (len(own) > 15))
            features.append([1 + zlib.crc32(t.encode()) % (FEATURES - 1) if t else 0 for t in told])
        sizes.append(len(spans))
    return Tokens(np.array(sizes), np.array(spans, np.int64).reshape(-1, 2), np.array(features, np.int32).reshape(-1, 6), np.array(links, np.int64).reshape(-1, 3))


def _normal(x: np.ndarray) -> np.ndarray:
    """Logarithms shifted so that their exponentials add up to one."""
    x = x - x.max(axis=-1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=-1, keepdims=True))


def link_marginals(pull: np.ndarray, links: np.ndarray, bonds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's probability of each kind, and the expected pairs of kinds for each sort of link.

    ``pull`` holds each token's own log weights and ``bonds`` those of the pairs for each sort of link.
    Loopy belief propagation: exact where the links make no ring.
    """
    a, b, sort = links.T
    kinds = pull.shape[1]
    to_a, to_b = np.zeros((2, len(links), kinds))

    def beliefs() -> np.ndarray:
        total = pull.copy()
        np.add.at(total, a, to_a)
        np.add.at(total, b, to_b)
        return total

    for _ in range(ROUNDS if len(links) else 0):
        total = beliefs()
        from_a, from_b = total[a] - to_a, total[b] - to_b
        new_b = _normal(np.log(np.exp(_normal(from_a)[:, :, None] + bonds[sort]).sum(axis=1)))
        new_a = _normal(np.log(np.exp(_normal(from_b)[:, None, :] + bonds[sort]).sum(axis=2)))
        change = max(np.abs(np.exp(new_a) - np.exp(to_a)).max(), np.abs(np.exp(new_b) - np.exp(to_b)).max())
        to_a, to_b = new_a, new_b
        if change < 1e-4:
            break
    total = beliefs()
    pairs = (total[a] - to_a)[:, :, None] + (total[b] - to_b)[:, None, :] + bonds[sort]
    pairs = np.exp(_normal(pairs.reshape(len(links), kinds * kinds)))
    expected = np.zeros((len(bonds), kinds * kinds))
    np.add.at(expected, sort, pairs)
    return np.exp(_normal(total)), expected.reshape(bonds.shape)


class PrivacyModel(NamedTuple):
    weights: np.ndarray  # of each feature towards no data and each kind
    bonds: np.ndarray  # of pairs of kinds, for neighbours and for repetitions

    def chances(self, tokens: Tokens) -> np.ndarray:
        """The probability that each token is no data, or of each kind."""
        return link_marginals(_pull(self.weights, tokens.features), tokens.links, self.bonds)[0]


def _pull(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    pull = weights[features].sum(axis=1)
    pull[:, 0] += UNKNOWN
    return pull


def _labels(texts: list[str], tokens: Tokens) -> np.ndarray:
    """0 for tokens outside all patterns' finds, else one more than the kind."""
    made = np.zeros(len(tokens.spans), np.int64)
    for text, a, b in zip(texts, tokens.bounds[:-1], tokens.bounds[1:]):
        starts, ends = tokens.spans[a:b].T
        for kind, start, end in pattern_spans(text):
            made[a + np.flatnonzero((starts < end) & (ends > start))] = kind + 1
    return made


def fit_privacy(texts: DataFrame, most: int = FIT_TEXTS) -> PrivacyModel | None:
    """A field that learns from what the patterns find in about ``most`` of the texts with a digit or an @; None where there are none."""

    def prepare(column: pa.Array) -> list[pa.Array]:
        rows = []
        for text in column.to_pylist():
            tokens = tokens_of([text], FIT_TOKENS)
            rows.append((tokens.features.ravel().tolist(), tokens.links.ravel().tolist(), _labels([text], tokens).tolist()))
        return [pa.array([r[k] for r in rows], pa.list_(pa.int64())) for k in range(3)]

    telling = about(texts.filter(F.col("text").rlike("[0-9@]")).select("text"), most, "text")
    rows = with_text_columns(telling, prepare, "features array<long>, links array<long>, labels array<long>", keep=[]).toArrow().to_pylist()
    labels = np.array([x for r in rows for x in r["labels"]], np.int64)
    if not len(labels):
        return None
    features = np.concatenate([np.array(r["features"], np.int64) for r in rows]).reshape(len(labels), -1)
    first = np.cumsum([0] + [len(r["labels"]) for r in rows])
    links = np.concatenate([np.array(r["links"], np.int64).reshape(-1, 3) + [f, f, 0] for r, f in zip(rows, first)])
    kinds = len(KINDS) + 1
    seen = np.zeros((2, kinds, kinds))
    np.add.at(seen, (links[:, 2], labels[links[:, 0]], labels[links[:, 1]]), 1)
    size = kinds * FEATURES
    # without evidence, a repetition is taken to be of the same kind
    prior = np.concatenate([np.zeros(size + kinds * kinds), np.eye(kinds).ravel() * 2])

    def gradient(w: np.ndarray) -> np.ndarray:
        table, bonds = w[:size].reshape(-1, kinds), w[size:].reshape(2, kinds, kinds)
        chance, pairs = link_marginals(_pull(table, features), links, bonds)
        chance[np.arange(len(labels)), labels] -= 1
        slope = np.zeros_like(table)
        np.add.at(slope, features, chance[:, None, :])
        slope[0] = 0
        return np.concatenate([slope.ravel(), (pairs - seen).ravel()]) + 0.1 * (w - prior)

    w = descent(gradient, prior.copy(), 80, 0.1)
    return PrivacyModel(w[:size].reshape(-1, kinds), w[size:].reshape(2, kinds, kinds))


def _added(tokens: Tokens, chance: np.ndarray, text: int, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Runs of neighbours that are likely of one kind and touch none of the ``known`` spans."""
    found, last = [], None
    here = slice(tokens.bounds[text], tokens.bounds[text + 1])
    kinds = np.where(chance[here].max(axis=1) > 0.5, chance[here].argmax(axis=1), 0)
    neighbours = set(tokens.links[tokens.links[:, 2] == 0][:, 1].tolist()) if kinds.any() else set()
    for i in np.flatnonzero(kinds):
        start, end = tokens.spans[here][i].tolist()
        if any(a < end and start < b for _, a, b in known):
            continue
        if last == i - 1 and found[-1][0] == kinds[i] - 1 and here.start + i in neighbours:
            found[-1] = (found[-1][0], found[-1][1], end)
        else:
            found.append((int(kinds[i]) - 1, start, end))
        last = i
    return found


def with_personal_data(docs: DataFrame, model: PrivacyModel | None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``spans``: the personal data in ``text``, by kind and start.

    Each has its ``kind``, the code point where it starts and the one after its end, and whether a
    pattern found it; the ``model`` adds the others. Null and empty texts have none. ``keep`` names the
    columns of ``docs`` that stay (default: all).
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        made: list[list[dict]] = [[]] * len(column)
        telling = np.flatnonzero(pc.match_substring_regex(column, "[0-9@]").fill_null(False).to_numpy(zero_copy_only=False))
        texts = [column[int(i)].as_py() for i in telling]
        tokens = tokens_of(texts)
        chance = model.chances(tokens) if model else None
        for k, row in enumerate(telling):
            known = pattern_spans(texts[k])
            added = [] if model is None else _added(tokens, chance, k, known)
            spans = sorted([(*s, True) for s in known] + [(*s, False) for s in added])
            made[row] = [{"kind": KINDS[kind], "start": a, "end": b, "by_pattern": p} for kind, a, b, p in spans]
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])
        return [pa.array(made, pa.list_(span))]

    return with_text_columns(docs, compute, f"spans {SPAN}", keep=keep)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """How much personal data every document holds, and where."""
    docs = read_table(spark, root, "documents")
    found = with_personal_data(docs, fit_privacy(docs), keep=["doc_id"])
    plain = F.filter("spans", lambda s: s["by_pattern"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
