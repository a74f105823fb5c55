"""SimHash near-duplicates: 64-bit fingerprints linked when few bits differ.

Fingerprints are cut into five blocks.  Two that differ in at most three bits agree in
two blocks at least, so every pair of blocks is a bucket key and each close pair meets
in some bucket.  Inside a bucket a Gray-order index finds the close pairs, of which only
as many are passed on as connect the bucket's fingerprints.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.components import connected_components
from tillhouse.llm.gray_index import GrayIndex, gray_rank, join_labels
from tillhouse.llm.shared import stored, text_slices

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
# Keyed fingerprints that one task searches, on average.
TASK_KEYS = 4_000_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if over half of all shingle hashes set it.

    ASCII letters are lower-cased; words are runs without ASCII white space.  Repeated
    shingles count each time.  A text with fewer words is one shingle, one without
    words has the fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.dtype("<u8"), n)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    over_half = 2 * bits.sum(axis=0, dtype=np.int64) > n
    return int(np.packbits(over_half, bitorder="little").view("<u8")[0])


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``id, code`` per row, ``code`` being the fingerprint's bits as a long.  NULL text counts as empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            codes = [fingerprint(t or b"", shingle_words) for t in batch.column("text").to_pylist()]
            signed = np.array(codes, np.uint64).view(np.int64)
            yield pa.record_batch([batch.column("id"), pa.array(signed)], names=["id", "code"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, code long")


def _bucket_keys(max_bits: int) -> F.Column:
    """An array of keys such that codes within ``max_bits`` share one: all pairs of blocks."""
    n = max_bits + 2
    edges = [64 * i // n for i in range(n + 1)]
    code = F.col("code")
    blocks = [
        F.shiftrightunsigned(code, lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)) for lo, hi in zip(edges, edges[1:])
    ]
    return F.array(*[F.xxhash64(F.lit(i), a, b) for i, (a, b) in enumerate(combinations(blocks, 2))])


def close_links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``code`` values within ``max_bits`` bits.

    Chains of links reach every close pair; pairs already connected inside a bucket are
    left out, so a bucket of n codes gives fewer than n links.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("bucket").to_numpy(), b.column("code").to_numpy()) for b in batches]
        if not parts:
            return
        bucket, codes = (np.concatenate(x) for x in zip(*parts))
        codes = codes.view(np.uint64)
        order = np.lexsort((gray_rank(codes), bucket))
        bucket, codes = bucket[order], codes[order]
        same = np.flatnonzero(bucket[1:] == bucket[:-1])
        paired = np.zeros(len(bucket), bool)
        paired[same] = paired[same + 1] = True
        bucket, codes = bucket[paired], codes[paired]
        if not len(codes):
            return
        starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        labels = np.arange(len(codes))
        for a, b in GrayIndex(codes, starts).links(max_bits):
            join_labels(labels, a, b)
        linked = np.flatnonzero(labels != np.arange(len(codes)))
        ends = [pa.array(codes[x].view(np.int64)) for x in (linked, labels[linked])]
        yield pa.record_batch(ends, names=["a", "b"])

    keyed = codes.select("code", F.explode(_bucket_keys(max_bits)).alias("bucket"))
    keys = codes.count() * math.comb(max_bits + 2, 2)
    tasks = max(codes.sparkSession.sparkContext.defaultParallelism, math.ceil(keys / TASK_KEYS))
    return keyed.repartition(tasks, "bucket").mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per input row: id, ``fingerprint`` (16 hex digits), ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most ``max_bits``
    differing bits.  Texts without words share the fingerprint 0 and so one component.
    A row without an id takes part in linking; its component is named by the others'
    ids, and is NULL if none has one.
    """
    rows = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    codes = stored(rows.groupBy("code").agg(F.min("id").alias("first_id")), "codes")
    roots = connected_components(close_links(codes.select("code"), max_bits)).withColumnRenamed("node", "code")
    rooted = codes.join(roots, "code", "left").select("code", "first_id", F.coalesce("root", "code").alias("root"))
    named = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "components")
    by_code = stored(rooted.join(named, "root").select("code", "component_id"), "components")
    return rows.join(by_code, "code").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with the row of the smallest id left of each near-duplicate component.

    Rows without an id are kept.  Where an id stands on different texts, each text is
    judged by itself; rows that repeat both stay or go together.
    """
    key = F.when(docs[id_col].isNotNull(), F.struct(docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("hash")))
    found = near_duplicates(docs.select(key.alias("key"), docs[text_col].alias("text")), "key", "text", **settings)
    dropped = found.where("key != component_id").select("key.*").distinct()
    same = (docs[id_col] == dropped["id"]) & (F.xxhash64(docs[text_col]) == dropped["hash"])
    return docs.join(dropped, same, "left_anti")
