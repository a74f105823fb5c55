"""Byte-level BPE encoding and decoding with every distinct word encoded once.

Documents are dealt to blocks.  The distinct words of all blocks meet in one shuffle,
where each is encoded once; the ids go back to the blocks that hold the word, and there
every document's words are replaced by their ids in order.  Only distinct words per block
travel, not every word with its place.  Decoding joins ids to the bytes of each token.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tillhouse.llm.shared import block_count, text_slices

# How byte-level BPE vocabularies split text before merging bytes.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLOCK_BYTES = 32 << 20
# Encoded words a task collects before it sends them to their blocks.
SENT_WORDS = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids, from a file of base64 tokens with ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _to_bytes(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _documents(packed: pa.Table) -> Iterator[pa.RecordBatch]:
    for data in packed.column("docs"):
        yield from pa.ipc.open_stream(data.as_buffer())


def _pack_words(words: list[str], ids: list[bytes]) -> bytes:
    """Encoded words as one compressed string: lengths, then the words, then their ids."""
    lengths = np.array([(len(w), len(i)) for w, i in zip(words, ids)], "<u4").T
    raw = lengths.tobytes() + b"".join(ids) + "".join(words).encode()
    return np.array([len(words), len(raw)], "<u4").tobytes() + pa.compress(raw, "zstd", asbytes=True)


def _unpack_words(packed: bytes) -> Iterator[tuple[str, bytes]]:
    n, size = np.frombuffer(packed, "<u4", 2).tolist()
    raw = pa.decompress(packed[8:], size, "zstd", asbytes=True)
    letters, widths = np.frombuffer(raw, "<u4", 2 * n).reshape(2, n)
    stops = (8 * n + np.cumsum(widths, dtype=np.int64)).tolist()
    words, ends = raw[stops[-1] :].decode(), np.cumsum(letters).tolist()
    for a, b, c, d in zip([0, *ends], ends, [8 * n, *stops], stops):
        yield words[a:b], raw[c:d]


def encode_documents(
    docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: id, ``ids`` and ``decoded``, both binary.

    ``ids`` are little-endian unsigned 32-bit token ids, those that ``tiktoken`` gives
    without special tokens; ``decoded`` are the bytes they stand for.  ``ranks_file`` has
    to be at a path every executor can open.  A NULL text counts as empty: no ids.
    """
    return _encode(docs, ranks_file, id_col, text_col, digest=False)


def encode_digests(
    docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """As :func:`encode_documents`, but with digests in place of ids and bytes.

    Columns: id, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``.
    """
    return _encode(docs, ranks_file, id_col, text_col, digest=True)


def _encode(docs: DataFrame, ranks_file: str, id_col: str, text_col: str, digest: bool) -> DataFrame:
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    blocks = block_count(rows, "text", BLOCK_BYTES)
    kind = rows.schema["id"].dataType.simpleString()

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One compressed row for each block that a slice has documents of."""
        for batch in text_slices(batches):
            numbers = batch.column("block").to_numpy()
            present = np.unique(numbers)
            body = batch.select(["id", "text"])
            data = [_to_bytes(body.filter(pa.array(numbers == b))) for b in present]
            yield pa.record_batch([pa.array(present), pa.array(data, pa.binary())], names=["block", "docs"])

    def distinct_words(key: tuple[pa.Scalar], packed: pa.Table) -> pa.Table:
        find, found = regex.compile(PRE_TOKEN).findall, set()
        for batch in _documents(packed):
            for text in batch.column("text").to_pylist():
                found.update(find(text))
        words = pa.array(found, pa.string())
        return pa.table([pa.array([key[0].as_py()] * len(words), pa.int64()), words], names=["block", "word"])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tiktoken.Encoding("words", pat_str=PRE_TOKEN, mergeable_ranks=read_ranks(ranks_file), special_tokens={})

        def send(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            """One row per block; sorted words compress best."""
            table = pa.Table.from_batches(held).sort_by([("block", "ascending"), ("word", "ascending")])
            numbers = table.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
            words, ids = table.column("word").to_pylist(), table.column("ids").to_pylist()
            packed = [_pack_words(words[a:b], ids[a:b]) for a, b in zip(cuts, cuts[1:])]
            return pa.record_batch([pa.array(numbers[cuts[:-1]]), pa.array(packed, pa.binary())], names=["block", "words"])

        held, size = [], 0
        for batch in batches:
            ids = [np.array(codec.encode_ordinary(w), "<u4").tobytes() for w in batch.column("word").to_pylist()]
            blocks = batch.column("blocks")
            rows = pc.list_parent_indices(blocks)
            columns = [pc.list_flatten(blocks), batch.column("word").take(rows), pa.array(ids, pa.binary()).take(rows)]
            held.append(pa.record_batch(columns, names=["block", "word", "ids"]))
            size += len(rows)
            if size >= SENT_WORDS:
                yield send(held)
                held, size = [], 0
        if size:
            yield send(held)

    def assemble(packed: pa.Table, encoded: pa.Table) -> pa.Table:
        find = regex.compile(PRE_TOKEN).findall
        ids_of = {word: ids for part in encoded.column("words") for word, ids in _unpack_words(part.as_py())}
        bytes_of = {rank: token for token, rank in read_ranks(ranks_file).items()}
        out = []
        for batch in _documents(packed):
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                ids = b"".join(map(ids_of.__getitem__, find(text)))
                decoded = b"".join(map(bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                if digest:
                    out.append((doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
                else:
                    out.append((doc_id, ids, decoded))
        return pa.table([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    kinds = [pa.int64(), pa.string(), pa.string()] if digest else [pa.binary(), pa.binary()]
    names = ["id", "n_tokens", "ids_sha256", "decoded_sha256"] if digest else ["id", "ids", "decoded"]
    result = "n_tokens long, ids_sha256 string, decoded_sha256 string" if digest else "ids binary, decoded binary"
    kinds.insert(0, to_arrow_type(rows.schema["id"].dataType))

    block = F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).alias("block")
    packed = rows.select("id", "text", block).mapInArrow(pack, "block long, docs binary")
    encoded = (
        packed.groupBy("block")
        .applyInArrow(distinct_words, "block long, word string")
        .groupBy("word")
        .agg(F.collect_list("block").alias("blocks"))
        .mapInArrow(encode, "block long, words binary")
    )
    return (
        packed.groupBy("block")
        .cogroup(encoded.groupBy("block"))
        .applyInArrow(assemble, f"id {kind}, {result}")
        .withColumnRenamed("id", id_col)
    )
