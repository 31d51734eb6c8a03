"""Word pairs, triples and quadruples that belong together, by how often their parts occur alone.

A phrase can only be frequent if its beginning and its end are. So frequent phrases are counted width by
width: those of one width go to the tasks as a double-array trie, all positions of the texts advance
through it together, a word at a time, and the accepting states are counted with each word that follows,
where the next position accepts too. The sums over all tasks are the counts of the next width, in each language.

A trie holds a bounded number of phrases; more of them are dealt over several tries, each with a pass
of its own over the texts. One of several tries can't tell whether a phrase's end is frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.texts import by_byte, mixed, row_parts, spaced_words, text_slices, words_of
from quarry.session import new_work_dir
from quarry.sources.tables import read_table

PHRASES_AT_ONCE = 1_000_000
WIDEST = 4
DIGIT = 11  # bits of a word's number that one step through the trie reads
ROOM = 1 << 16  # places by which the array grows for a large family
ENDS = b".,;:!?\n\v\f\r"
NO_LANGUAGE = "und"


class PhraseTrie:
    """A double-array trie: the child of state s by the digit d is ``base[s] + d`` if ``owner`` there is s.

    ``phrases`` are lists of word hashes. Each word is read as two digits of its number among the
    words of the trie, so that no state has more than 2048 children.
    """

    def __init__(self, phrases: pa.ListArray):
        bounds, hashes = phrases.offsets.to_numpy().astype(np.int64), phrases.values.to_numpy().view(np.uint64)
        self.words, number = np.unique(hashes, return_inverse=True)
        self.base, self.owner = np.zeros(1, np.int32), np.full(1, -1, np.int32)
        self.rng = np.random.default_rng(0)
        sizes = np.diff(bounds)
        self.widest = int(sizes.max(initial=0))
        state = np.zeros(len(sizes), np.int32)
        for k in range(self.widest):
            longer = np.flatnonzero(sizes > k)
            for digit in self._digits(number[bounds[longer] + k]):
                state[longer] = self._grow(state[longer], digit)
        self.phrase = np.full(len(self.base), -1, np.int32)
        self.phrase[state] = np.arange(len(sizes))

    @staticmethod
    def _digits(number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return number >> DIGIT, number & ((1 << DIGIT) - 1)

    def _grow(self, state: np.ndarray, digit: np.ndarray) -> np.ndarray:
        """Give the states these children, and return the child of each."""
        pairs = np.unique(state.astype(np.int64) << 32 | digit)
        parent, digits = pairs >> 32, pairs & 0xFFFFFFFF
        first = np.flatnonzero(np.append(True, parent[1:] != parent[:-1]))
        sizes = np.diff(np.append(first, len(pairs)))
        self._lengthen(max(0, len(pairs) * 5 // 4 + (2 << DIGIT) - int((self.owner == -1).sum())))
        few = sizes <= 4
        for f, n in sorted(zip(first[~few].tolist(), sizes[~few].tolist()), key=lambda x: -x[1]):
            own = digits[f : f + n]
            while True:  # some places at random, most near the end, where most are free; then a longer array
                end = len(self.owner) - (1 << DIGIT)
                tried = np.append(self.rng.integers(0, end, 16), self.rng.integers(max(0, end - ROOM), end, 48))
                fits = np.flatnonzero((self.owner[tried[:, None] + own] == -1).all(axis=1))
                if len(fits):
                    break
                self._lengthen(ROOM)
            self._settle(parent[f], own, tried[fits[0]])
        rest = np.flatnonzero(np.repeat(few, sizes))
        while len(rest):  # all small families at once; those that meet another try again
            of = parent[rest]
            opens = np.append(True, of[1:] != of[:-1])
            family = np.cumsum(opens) - 1
            tried = self.rng.integers(0, len(self.owner) - (1 << DIGIT), opens.sum())
            place = tried[family] + digits[rest]
            _, earliest = np.unique(place, return_index=True)
            bad = self.owner[place] != -1
            bad[np.setdiff1d(np.arange(len(place)), earliest, assume_unique=True)] = True
            stuck = np.bincount(family[bad], minlength=len(tried)) > 0
            good = ~stuck[family]
            self._settle(of[good], digits[rest[good]], tried[family[good]])
            if stuck.mean() > 0.9:
                self._lengthen(len(self.owner) // 8)
            rest = rest[~good]
        return (self.base[state] + digit).astype(np.int32)

    def _lengthen(self, more: int) -> None:
        self.base = np.append(self.base, np.zeros(more, np.int32))
        self.owner = np.append(self.owner, np.full(more, -1, np.int32))
        self.owner[0] = -2  # the root is nobody's child

    def _settle(self, parent, digits: np.ndarray, base) -> None:
        self.base[parent] = base
        self.owner[base + digits] = parent

    def advance(self, hashes: np.ndarray, left: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``positions, phrases``: where phrases of one word start and which, then of two words, and so on.
        ``left`` tells how many words a piece of text still has from each word on."""
        number = np.minimum(np.searchsorted(self.words, hashes), max(len(self.words) - 1, 0))
        known = self.words[number] == hashes if len(self.words) else np.zeros(len(hashes), bool)
        at, state = np.arange(len(hashes)), np.zeros(len(hashes), np.int32)
        for k in range(self.widest):
            on = left[at] > k
            at, state = at[on], state[on]
            on = known[at + k]
            at, state = at[on], state[on]
            for step in range(2):
                child = self.base[state] + self._digits(number[at + k])[step]
                on = self.owner[child] == state
                at, state = at[on], child[on]
            phrase = self.phrase[state]
            full = phrase >= 0
            yield at[full], phrase[full]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``lang, words, left, bytes`` for the texts of one language after the other: their words, and how
    many words the piece of text still has from each word on."""
    cut = np.zeros(256, bool)
    cut[list(ENDS)] = True
    alphabet = spaced_words() & ~cut
    for batch in (part for whole in batches for part in row_parts(whole)):
        batch = batch.sort_by("lang")
        codes = batch["lang"].dictionary_encode().indices.to_numpy()
        opens = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if len(codes) else []
        for a, b in zip(opens, np.append(opens[1:], len(codes))):
            for _, _, data, offsets in text_slices(batch["text"][a:b]):
                words = words_of(data, offsets, alphabet)
                n = len(words.hashes)
                passed = np.cumsum(by_byte(cut, data), dtype=np.int32)
                last = np.ones(n, bool)
                last[:-1] = passed[words.starts[1:]] != passed[words.starts[:-1]]
                last[words.bounds[1:][words.counts > 0] - 1] = True
                ends = np.flatnonzero(last) + 1
                left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(n)
                yield batch["lang"][int(a)].as_py(), words, left, data


def _word_counts(texts: DataFrame) -> DataFrame:
    """``lang, word, letters, times``: every word of each language by its hash and in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, _, data in _pieces(batches):
            found, first, times = np.unique(words.hashes, return_index=True, return_counts=True)
            raw = data.tobytes()
            letters = [raw[a : a + n].lower() for a, n in zip(words.starts[first].tolist(), words.lengths[first].tolist())]
            columns = [pa.repeat(pa.scalar(lang, pa.string()), len(found)), pa.array(found.view(np.int64)), pa.array(letters, pa.binary()), pa.array(times)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "letters", "times"])

    rows = texts.mapInArrow(count, "lang string, word long, letters binary, times long")
    return rows.groupBy("lang", "word").agg(F.first("letters").cast("string").alias("letters"), F.sum("times").alias("times"))


def _tries(phrases: DataFrame) -> Iterator[tuple[pa.ListArray, PhraseTrie, bool]]:
    """The different phrases (``words``) of all languages, a bounded number at a time, a trie of each lot, and
    whether it holds all of them."""
    different = phrases.select("words").distinct()
    lots = 1 + different.count() // PHRASES_AT_ONCE
    for lot in range(lots):
        own = different.filter(F.pmod(F.xxhash64("words"), F.lit(lots)) == lot).toArrow()["words"].combine_chunks()
        if len(own):
            yield own, PhraseTrie(own), lots == 1


def _followed(trie: PhraseTrie, all_known: bool, hashes: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``phrases, words``: the widest phrases of the trie where they occur and the word after each. If the trie
    knows all frequent phrases, only those that end in another one with this word."""
    *_, (at, phrase) = trie.advance(hashes, left)
    more = left[at] > trie.widest
    if all_known:
        more &= np.append(at[1:] == at[:-1] + 1, np.zeros(min(len(at), 1), bool))
    return phrase[more], hashes[at[more] + trie.widest]


def _longer(texts: DataFrame, phrases: DataFrame, least: int) -> DataFrame:
    """``lang, words, times`` of the phrases that begin with one of ``phrases``, have one word more, and
    occur at least ``least`` times in a language."""
    found = []
    for own, trie, all_known in _tries(phrases):

        def follow(batches: Iterator[pa.RecordBatch], trie=trie, all_known=all_known) -> Iterator[pa.RecordBatch]:
            for lang, words, left, _ in _pieces(batches):
                phrase, word = _followed(trie, all_known, words.hashes, left)
                _, first, times = np.unique(mixed(word + phrase.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True, return_counts=True)
                columns = [pa.repeat(pa.scalar(lang, pa.string()), len(first)), pa.array(phrase[first]), pa.array(word[first].view(np.int64)), pa.array(times)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "word", "times"])

        def join(batches: Iterator[pa.RecordBatch], own=own) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                begun = own.take(batch["phrase"]).flatten().to_numpy().reshape(len(batch), -1)
                whole = np.column_stack([begun, batch["word"].to_numpy()])
                lists = pa.ListArray.from_arrays(np.arange(len(whole) + 1, dtype=np.int32) * whole.shape[1], whole.ravel())
                yield pa.RecordBatch.from_arrays([batch["lang"], lists, batch["times"]], names=["lang", "words", "times"])

        counts = texts.mapInArrow(follow, "lang string, phrase int, word long, times long").groupBy("lang", "phrase", "word").agg(F.sum("times").alias("times"))
        found.append(counts.filter(F.col("times") >= least).mapInArrow(join, "lang string, words array<long>, times long"))
    return reduce(DataFrame.unionByName, found) if found else phrases.limit(0)


def collocations(docs: DataFrame, least: int = 30, most: int = 2_000, inside: int = 80) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``most`` tightest phrases of two to four words in each language.

    ``docs`` has ``text`` and ``lang``; no language counts as ``und``, and null and empty texts have no
    words. Texts are cut at ``.,;:!?`` and line ends, A-Z count as a-z, and phrases lie within a piece.
    A phrase occurs ``a`` times, ``least`` times or more. Of its cuts in two, the one counts at which
    its two parts, found ``l`` and ``r`` times, say least for it: ``score`` is 2000000 * a / (l + r).
    A phrase is left out where at least ``inside`` percent of its occurrences may lie in one longer
    phrase. ``n`` counts all words of the language. Equal scores go by ``a``, then by the phrase.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "collocations")
    texts = docs.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    words = written(_word_counts(texts), "words")
    often = words.filter(F.col("times") >= least)
    widths = [written(often.select("lang", F.array("word").alias("words"), "times"), "width-1")]
    for width in range(2, WIDEST + 1):
        widths.append(written(_longer(texts, widths[-1], least), f"width-{width}"))
    counts = reduce(DataFrame.unionByName, widths)

    found = reduce(DataFrame.unionByName, widths[1:]).withColumnRenamed("times", "a")
    size = F.size("words")
    longer = found.filter(size > 2).select("lang", F.col("a").alias("longer"), "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("width"))
    parts = longer.select("lang", "longer", F.explode(F.transform(F.sequence(F.lit(1), size - F.col("width") + 1), lambda i: F.slice("words", i, F.col("width")))).alias("words"))
    covered = parts.groupBy("lang", "words").agg(F.max("longer").alias("longer"))
    kept = found.join(covered, ["lang", "words"], "left").filter(F.coalesce(100 * F.col("longer") < inside * F.col("a"), F.lit(True)))

    cuts = kept.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("words", F.lit(1), F.col("k")).alias("first"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("words").alias(part), F.col("times").alias(name)), ["lang", part])
    score = F.expr("(cast(2000000 as decimal(7, 0)) * a) div (l + r)").alias("score")  # in decimals: the product may pass 64 bits
    scored = cuts.groupBy("lang", "words", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    spelled = scored.select("lang", "words", F.posexplode("words").alias("place", "word")).join(often.select("lang", "word", "letters"), ["lang", "word"])
    spelled = spelled.groupBy("lang", "words").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "letters"))), lambda w: w["letters"]), " ").alias("phrase"))
    ranked = scored.join(spelled, ["lang", "words"]).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = ranked.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= most)
    return best.join(words.groupBy("lang").agg(F.sum("times").alias("n")), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 tightest phrases of each language of the documents."""
    return collocations(read_table(spark, root, "documents"))


DOCUMENT_COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w
  FROM (SELECT lang, unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece FROM documents)),
starts AS (SELECT lang, w, unnest(range(1, len(w) + 1)) AS i FROM pieces),
counts AS (SELECT lang, w[i:i + k - 1] AS p, count(*) AS f FROM starts, range(1, 5) AS widths(k) WHERE i + k - 1 <= len(w) GROUP BY ALL),
found AS (SELECT lang, p, f AS a FROM counts WHERE len(p) > 1 AND f >= 30),
parts AS (
  SELECT lang, p[i:i + k - 1] AS p, max(a) AS longer FROM found, range(2, 4) AS widths(k), range(1, 4) AS starts(i)
  WHERE k < len(p) AND i + k - 1 <= len(p) GROUP BY ALL),
kept AS (SELECT found.* FROM found LEFT JOIN parts USING (lang, p) WHERE longer IS NULL OR 100 * longer < 80 * a),
cuts AS (
  SELECT kept.lang, kept.p, a, k, x.f AS l, y.f AS r, (2000000 * CAST(a AS HUGEINT)) // (x.f + y.f) AS score
  FROM kept, range(1, 4) AS cut(k), counts x, counts y
  WHERE k < len(kept.p) AND x.lang = kept.lang AND y.lang = kept.lang AND x.p = kept.p[1:k] AND y.p = kept.p[k + 1:]
  QUALIFY row_number() OVER (PARTITION BY kept.lang, kept.p ORDER BY score, k) = 1),
totals AS (SELECT lang, CAST(sum(f) AS BIGINT) AS n FROM counts WHERE len(p) = 1 GROUP BY lang)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(p, ' ')) AS rank,
  array_to_string(p, ' ') AS phrase, a, l, r, n, CAST(score AS BIGINT) AS score
FROM cuts JOIN totals USING (lang) QUALIFY rank <= 2000
"""
