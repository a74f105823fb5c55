"""Token counts of documents without building their token ids.

A byte-level tokenizer splits a text into pre-tokens and never merges across them, so a
document's count is the sum over its distinct pre-tokens of frequency times pieces.

The frequencies are stored by chunks of documents, each with its own list of pre-tokens.  The
lists of all chunks are sorted together, so that the pieces of each distinct pre-token are
counted once, and a join takes the counts back to the chunks.  Texts are not shuffled, and a
pre-token that stands in every document has one row a chunk.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tillhouse.llm.shared import stored, text_slices
from tillhouse.llm.word_pieces import WordPieces, shared_word_pieces

# How byte-level BPE vocabularies split text before merging bytes.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


# Bytes of text whose pre-tokens share one list.
CHUNK_BYTES = 32 << 20


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers, compressed; small ones take little space as their high bytes lie together."""
    return pa.compress(numbers.astype("<u4").view("u1").reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * n, "zstd"), "u1").reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


class Chunk:
    """Pre-token frequencies of some documents, as places in one list of pre-tokens."""

    def __init__(self) -> None:
        self.size = 0
        self.ids, self.n_bytes = [], []
        self.vocabulary: dict[str, int] = {}
        # How many different pre-tokens each document has; tokens of texts that have to be encoded whole.
        self.distinct, self.whole = array("q"), array("q")
        self.places, self.times = array("I"), array("I")

    def add(self, text: str, pieces: WordPieces) -> None:
        words = pieces.words(text)
        self.whole.append(len(pieces.whole(text)) // 4 if words is None else 0)
        found = Counter(words or ())
        known = self.vocabulary
        self.places.extend([known.setdefault(word, len(known)) for word in found])
        self.times.extend(found.values())
        self.distinct.append(len(found))

    def frequencies(self) -> bytes:
        """The places of each document's pre-tokens in rising order, as steps, then their frequencies."""
        places, times = np.frombuffer(self.places, "u4"), np.frombuffer(self.times, "u4")
        document = np.repeat(np.arange(len(self.distinct), dtype=np.uint64), np.array(self.distinct))
        order = np.argsort((document << np.uint64(32)) | places)
        return _packed(np.concatenate([np.diff(places[order], prepend=np.uint32(0)), times[order]]))

    def row(self, number: int, id_type: pa.DataType) -> pa.RecordBatch:
        return pa.record_batch({
            "chunk": pa.array([number], pa.int64()),
            "ids": pa.array([self.ids], pa.list_(id_type)),
            "n_bytes": pa.array([self.n_bytes], pa.list_(pa.int64())),
            "whole": pa.array([self.whole], pa.list_(pa.int64())),
            "distinct": pa.array([self.distinct], pa.list_(pa.int64())),
            "frequencies": pa.array([self.frequencies()], pa.binary()),
            "vocabulary": pa.array([list(self.vocabulary)], pa.list_(pa.string())),
        })


def token_counts(
    docs: DataFrame, tokenizer_file: str, limit: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: id, ``n_bytes``, ``n_tokens``, ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer_file`` is a byte-level BPE file of the ``tokenizers`` library, at a path
    every executor can open.  Strings of special tokens count as the library reads them.
    A NULL text counts as empty: no bytes, no tokens.
    """

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind, id_type = rows.schema["id"].dataType.simpleString(), to_arrow_type(rows.schema["id"].dataType)

    def frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared_word_pieces(tokenizer_file, PRE_TOKEN)
        number, chunk = TaskContext.get().partitionId() << 32, Chunk()
        for batch in text_slices(batches):
            sizes = batch.column("n_bytes").to_pylist()
            chunk.ids += batch.column("id").to_pylist()
            chunk.n_bytes += sizes
            for text in batch.column("text"):
                chunk.add(text.as_py(), pieces)
            chunk.size += sum(sizes)
            if chunk.size >= CHUNK_BYTES:
                yield chunk.row(number, id_type)
                number, chunk = number + 1, Chunk()
        if chunk.ids:
            yield chunk.row(number, id_type)

    def count_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared_word_pieces(tokenizer_file, PRE_TOKEN)
        for batch in batches:
            words = batch.column("word").dictionary_encode()
            counts = pa.array([len(pieces.tokens(word)) for word in words.dictionary.to_pylist()], pa.int32())
            columns = [batch.column("of_chunk"), batch.column("place"), counts.take(words.indices)]
            yield pa.record_batch(columns, names=["of_chunk", "place", "pieces"])

    def total(chunk: pa.Table, counted: pa.Table) -> pa.Table:
        [row] = chunk.to_pylist()
        pieces = np.zeros(counted.num_rows, np.int64)
        pieces[counted.column("place").to_numpy()] = counted.column("pieces").to_numpy()
        ends = np.cumsum([0, *row["distinct"]])
        steps, times = np.split(_unpacked(row["frequencies"], 2 * int(ends[-1])), 2)
        places = np.cumsum(steps, dtype=np.uint32)
        sums = np.concatenate([[0], np.cumsum(pieces[places] * times)])
        n_tokens = sums[ends[1:]] - sums[ends[:-1]] + np.array(row["whole"])
        columns = [pa.array(row["ids"], id_type), pa.array(row["n_bytes"], pa.int64()), pa.array(n_tokens, pa.int64())]
        return pa.table(columns, names=["id", "n_bytes", "n_tokens"])

    chunks = stored(rows.mapInArrow(
        frequencies,
        f"chunk long, ids array<{kind}>, n_bytes array<long>, whole array<long>, distinct array<long>, "
        "frequencies binary, vocabulary array<string>",
    ), "pre-token-frequencies")
    words = chunks.select(F.col("chunk").alias("of_chunk"), F.posexplode("vocabulary").alias("place", "word"))
    # Sorted, all rows of a pre-token reach the counting function together.
    counted = words.repartition("word").sortWithinPartitions("word").mapInArrow(
        count_pieces, "of_chunk long, place int, pieces int"
    )
    return (
        chunks.drop("vocabulary").groupBy("chunk")
        .cogroup(counted.groupBy("of_chunk"))
        .applyInArrow(total, f"id {kind}, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > limit)
        .withColumnRenamed("id", id_col)
    )
