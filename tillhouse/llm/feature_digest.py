"""Similarity digests of texts from their least typical byte windows.

Every 64-byte window of a text is ranked by how far its entropy lies from that of
ordinary prose.  Windows that stay the rarest among their neighbours are the text's
features; they are hashed into a chain of Bloom filters.  Texts that share passages share
features there, so their filters overlap in more bits than chance gives.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.shared import block_count, text_slices

WINDOW = 64
PROSE_ENTROPY = 3.6  # bits per byte of a window of ordinary prose
NEIGHBOURS = 64  # consecutive windows among which the rarest is chosen
CHOSEN = 16  # how often a window must be chosen to be a feature
FILTER_BITS = 2048
FILTER_FEATURES = 160
HASHES = 5
CHANCE = 0.1  # share of the possible extra overlap put down to chance
PIECE_BYTES = 1 << 20
BLOCK_BYTES = 32 << 20

_COUNTS = np.arange(WINDOW + 1)
_WEIGHT = np.round(1024 * _COUNTS * np.log2(np.maximum(_COUNTS, 1)))
# What the n-th equal byte of a window adds to the sum of count * log2(count).
_STEP = np.append(0, np.diff(_WEIGHT)).astype(np.int64)


def window_entropy(data: np.ndarray) -> np.ndarray:
    """Entropy in bits of every ``WINDOW`` consecutive bytes."""
    before, after = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)
    for lag in range(1, WINDOW):
        same = (data[lag:] == data[:-lag]).view(np.uint8)
        before[lag:] += same
        after[:-lag] += same
    entered = np.cumsum(_STEP[before])
    left = np.append(0, np.cumsum(_STEP[after]))
    return np.log2(WINDOW) - (entered[WINDOW - 1 :] - left[: len(data) - WINDOW + 1]) / (1024 * WINDOW)


def digests(texts: list[bytes]) -> list[bytes]:
    """The Bloom filter chain of each text; empty for an empty text."""
    out: list[bytes] = []
    piece: list[bytes] = []
    size = 0
    for text in texts:
        piece.append(text)
        size += len(text) + WINDOW + NEIGHBOURS
        if size >= PIECE_BYTES:
            out += _digest_piece(piece)
            piece, size = [], 0
    return out + (_digest_piece(piece) if piece else [])


def _digest_piece(texts: list[bytes]) -> list[bytes]:
    # Gaps keep the choice among neighbours inside each text.
    gap = bytes(WINDOW + NEIGHBOURS)
    padded = [t.ljust(WINDOW, b"\0") if t else b"" for t in texts]
    joined = gap + b"".join(t + gap for t in padded)
    lengths = np.array([len(t) for t in padded])
    starts = len(gap) + np.append(0, np.cumsum(lengths + len(gap)))[:-1]
    apart = np.abs(window_entropy(np.frombuffer(joined, np.uint8)) - PROSE_ENTROPY)
    windows = np.maximum(lengths - WINDOW + 1, 0)
    inside = np.repeat(starts, windows) + np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    none = np.iinfo(np.int64).max
    rank = np.full(len(apart), none)
    rank[inside] = ((WINDOW - apart[inside]) * 1024).astype(np.int64) << 32 | inside
    best, span = rank, 1
    while span < NEIGHBOURS:
        best, span = np.minimum(best[:-span], best[span:]), 2 * span
    chosen = np.bincount(best[best < none] & 0xFFFFFFFF, minlength=len(rank))
    features = np.flatnonzero(chosen >= CHOSEN)
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[i : i + WINDOW]) for i in features.tolist()), np.uint64, len(features)
    )
    owner = np.searchsorted(starts, features, "right") - 1
    # Texts of no length share their start with nothing, so owners are texts with windows.
    per_text = np.bincount(owner, minlength=len(texts))
    filters = -(-per_text // FILTER_FEATURES)
    first = np.cumsum(filters) - filters
    number = np.arange(len(features)) - (np.cumsum(per_text) - per_text)[owner]
    row = first[owner] + number // FILTER_FEATURES
    bits = np.zeros((filters.sum(), FILTER_BITS), bool)
    for i in range(HASHES):
        bits[row, ((hashes >> np.uint64(11 * i)) % np.uint64(FILTER_BITS)).astype(np.int64)] = True
    packed = np.packbits(bits, axis=1)
    return [packed[a : a + n].tobytes() for a, n in zip(first.tolist(), filters.tolist())]


def likeness(a: bytes, b: bytes) -> float:
    """How much of the shorter digest's bits the other one holds, from 0 (chance) to 1."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    few, many = (np.frombuffer(x, np.uint64).reshape(-1, FILTER_BITS // 64) for x in sorted((a, b), key=len))
    size_few, size_many = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (few, many))
    scores = np.zeros(len(few))
    for i, row in enumerate(few):
        common = np.bitwise_count(row & many).sum(axis=1, dtype=np.int64)
        most = np.minimum(size_few[i], size_many)
        chance = size_few[i] * size_many / FILTER_BITS
        floor = chance + CHANCE * (most - chance)
        scores[i] = ((common - floor) / np.maximum(most - floor, 1)).max()
    return float(np.average(scores.clip(0, 1), weights=size_few))


def with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``block, order_id, is_copy, id, text``: rows in blocks of ascending ids.

    Each block also holds a copy of the row that follows its last one (the very last is
    followed by the first), so neighbours meet without a sort of the whole table in one
    task.  Rows without an id come first.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("order_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    blocks = block_count(rows, "text", BLOCK_BYTES)
    # Blocks are even slices between some quantiles, so uneven ids still spread.
    knots = sorted({int(x) for x in rows.approxQuantile("order_id", [i / 64 for i in range(65)], 0.002)})
    per_knot = -(-blocks // max(1, len(knots)))
    knot_array = F.array(*[F.lit(k) for k in knots])
    at = F.greatest(F.size(F.filter(knot_array, lambda k: k <= F.col("order_id"))), F.lit(1))
    low, high = F.element_at(knot_array, at), F.get(knot_array, at)
    share = (F.col("order_id").cast("double") - low) / (high.cast("double") - low)
    slice_no = F.floor(per_knot * F.coalesce(share, F.lit(0.0))).cast("long")
    block = at * F.lit(per_knot) + F.least(F.greatest(slice_no, F.lit(0)), F.lit(per_knot - 1))
    keyed = rows.withColumn("block", block.cast("long"))
    # One row per block comes to the driver.
    firsts = sorted(keyed.groupBy("block").agg(F.min("order_id")).collect())
    before = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    opening = docs.sparkSession.createDataFrame(before, "order_id long, also_in long")
    copies = F.array(
        F.struct("block", F.lit(False).alias("is_copy")),
        F.struct(F.col("also_in").alias("block"), F.lit(True).alias("is_copy")),
    )
    return (
        keyed.join(F.broadcast(opening), "order_id", "left")
        .withColumn("place", F.explode(F.filter(copies, lambda c: c["block"].isNotNull())))
        .select("place.*", "order_id", "id", "text")
    )


def digest_with_edit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Digests of every text and of an edited form of it, with their likeness.

    The edited text replaces the last half of the characters (rounded down) by the first
    as many of the next document in ascending id order; the last one is followed by the
    first.  Columns: id, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint`` (hex), ``near_edited``, ``near_next``.

    A NULL text counts as empty; an empty text has an empty fingerprint.  Rows that share
    an id follow each other in the order of their texts.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last row, whose successor is still to come
        for batch in text_slices(batches):
            rows = list(zip(*(batch.column(c).to_pylist() for c in ("block", "is_copy", "id", "text"))))
            own = digests([row[3].encode() for row in rows])
            pairs = []
            for row, digest in zip(rows, own):
                if held and not held[0][1]:
                    pairs.append((*held, row, digest))
                held = row, digest
            if pairs:
                yield _compare(pairs, batch.schema.field("id").type)

    rows = with_next(docs, id_col, text_col)
    result = (
        "id {}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return (
        rows.repartition("block")
        .sortWithinPartitions("block", "is_copy", "order_id", "text")
        .mapInArrow(run, result.format(rows.schema["id"].dataType.simpleString()))
        .withColumnRenamed("id", id_col)
    )


def _compare(pairs: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    edited = []
    for (_, _, _, text), _, (_, _, _, following), _ in pairs:
        half = len(text) // 2
        edited.append((text[: len(text) - half] + following[:half]).encode())
    out = [
        (row[2], len(row[3]), hashlib.sha256(edit).hexdigest(), digest.hex(), changed.hex(),
         likeness(digest, changed), likeness(digest, next_digest))
        for (row, digest, _, next_digest), edit, changed in zip(pairs, edited, digests(edited))
    ]
    kinds = [id_type, pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)
