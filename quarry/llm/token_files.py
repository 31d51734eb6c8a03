"""Token ids of a corpus as ORC files, written in document order and read back in part.

Texts are sorted by document id over range partitions before they are encoded, so that only texts
are shuffled and never the larger ids. Each partition becomes one ORC file: its stripes hold the ids
with run-length encoding, can be read in parallel, and carry row indexes and a Bloom filter on the
document id, by which a reader skips what it does not look for.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.bpe import default_tokenizer
from quarry.llm.texts import Known, gathered, span_hashes, spaced_words, text_slices, with_text_columns, word_spans
from quarry.session import new_work_dir
from quarry.sources.tables import read_table

GROUP_BYTES = 1 << 23
#: White space that the split pattern of byte-level vocabularies knows besides space, tab and line ends.
OTHER_SPACE = "[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


class ChunkEncoder:
    """Encodes texts with the tokenizers library, each different chunk once.

    A chunk is a word with the white space before it; byte-level vocabularies never merge beyond
    its ends. Texts with other white space than ASCII's are encoded as a whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

        sizes = {i: len(token) for token, i in self.tokenizer.get_vocab().items()}
        self.sizes = np.array([sizes.get(i, 0) for i in range(1 + max(sizes))])
        self.known = Known()

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.int32), *found]), np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int64)

    def _chunk_ids(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Chunks from white space to the end of a word go to the library as one text: a token has as
        many letters as bytes, which tells where each chunk ends. The others go one by one."""
        alone = np.array([not c[0].isspace() or c[-1].isspace() for c in chunks], bool)
        joined = [c for c, own in zip(chunks, alone) if not own]
        ids, _ = self._ids(["".join(joined)])
        ends = np.cumsum([len(c.encode()) for c in joined])
        bounds = np.concatenate([[0], 1 + np.searchsorted(np.cumsum(self.sizes[ids]), ends)]).astype(np.int64)
        own, own_bounds = self._ids([c for c, own in zip(chunks, alone) if own])
        order = np.empty(len(chunks), np.int64)
        order[np.flatnonzero(~alone)] = np.arange(len(joined))
        order[np.flatnonzero(alone)] = len(joined) + np.arange(len(chunks) - len(joined))
        return gathered(np.concatenate([ids, own]), np.concatenate([bounds, len(ids) + own_bounds[1:]]), order)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``ids, bounds`` of whole texts; null and empty texts have none."""
        made, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        odd = np.flatnonzero(pc.match_substring_regex(column, OTHER_SPACE).fill_null(False).to_numpy(zero_copy_only=False))
        for start, last, data, offsets in text_slices(column, GROUP_BYTES):
            words, lengths = word_spans(data, offsets, spaced_words())
            ends = words + lengths
            tails = offsets[1:][np.diff(offsets) > 0]
            ends = np.sort(np.concatenate([ends, tails]), kind="stable")  # white space at the end of a text is a chunk too
            ends = ends[np.append(True, ends[1:] != ends[:-1])[: len(ends)]]
            begins = np.concatenate([[0], ends[:-1]])[: len(ends)]
            hashes, first, chunk = np.unique(span_hashes(data, begins, ends - begins), return_index=True, return_inverse=True)
            raw = data.tobytes()

            def make(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                at = first[new]
                return self._chunk_ids([raw[a:b].decode("utf-8", "replace") for a, b in zip(begins[at].tolist(), ends[at].tolist())])

            ids, bounds = self.known.get(hashes, make)
            ids, bounds = gathered(ids, bounds, chunk)
            bounds = bounds[np.searchsorted(begins, offsets)] if len(begins) else np.zeros(len(offsets), np.int64)
            whole = odd[(odd >= start) & (odd < last)]
            if len(whole):
                own, at = self._ids([column[int(i)].as_py() for i in whole])
                joined, cuts = np.concatenate([ids, own]), np.concatenate([bounds, bounds[-1] + at[1:]])
                order = np.arange(last - start)
                order[whole - start] = last - start + np.arange(len(whole))
                ids, bounds = gathered(joined, cuts, order)
            made.append(ids)
            sizes.append(np.diff(bounds))
        return np.concatenate(made), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])


@lru_cache(maxsize=1)
def chunk_encoder(definition: str) -> ChunkEncoder:
    """The encoder of a tokenizer file, one for each worker process: its known chunks serve all tasks."""
    return ChunkEncoder(definition)


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Write ``doc_id, ids`` of every document to a new folder of ORC files in ascending order of ``doc_id``.

    Each document ends with ``end_id``, which is all that null and empty texts have. Documents without
    an id come first. Rows that repeat an id all stay.
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        ids, bounds = chunk_encoder(definition).encode(column)
        ends = bounds[1:] + np.arange(len(column))
        closed = np.full(len(ids) + len(column), end_id, np.int32)
        inside = np.ones(len(closed), bool)
        inside[ends] = False
        closed[inside] = ids
        return [pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends + 1]), pa.int32()), pa.array(closed))]

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = with_text_columns(ordered, compute, "ids array<int>", keep=["doc_id"])
    encoded.write.options(**{"orc.bloom.filter.columns": "doc_id", "orc.row.index.stride": "1000", "orc.compress": "ZSTD"}).orc(path)


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id, ids`` from a folder of token files; with ``doc_ids``, only the stripes and row groups
    that may hold them are read."""
    found = spark.read.schema("doc_id long, ids array<int>").orc(path)
    return found if doc_ids is None else found.filter(F.col("doc_id").isin(doc_ids))


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of the documents in a folder of token files.

    ``start`` counts the ids of all documents before it. Only sums of files meet in one task.
    """

    def measure(batches):
        for batch in batches:
            ids = batch.column(1)
            bounds, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
            sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(bounds), pa.int64()), pa.array(sums, pa.int64()), batch.column(2)], names=["doc_id", "n_tokens", "ids_crc32", "file"])

    part = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).cast("int")
    rows = read_token_files(spark, path).select("doc_id", "ids", part.alias("file")).mapInArrow(measure, "doc_id long, n_tokens long, ids_crc32 long, file int")
    rows = rows.checkpoint()
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    before = files.select("file", (F.sum("size").over(Window.orderBy("file")) - F.col("size")).alias("before"))
    inside = Window.partitionBy("file").orderBy(F.col("doc_id").asc_nulls_first(), "n_tokens", "ids_crc32").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("start", F.sum("n_tokens").over(inside) - F.col("n_tokens")).join(before, "file")
    return placed.select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents to token files in the shared work folder and list where each lies in them."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, default_tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_positions(spark, path)
