"""Passages repeated across documents: runs of words that an earlier document holds too.

Texts are cut into windows of ``k`` consecutive words.  Neighbouring windows whose
smallest three-word hash (their minimiser) is the same travel together as one packed
string, so a word is sent about three times instead of ``k`` times.  Equal windows have
equal minimisers and meet in one bucket, where sorting finds them exactly.

Repeats inside a slice of documents are settled before anything is sent: of equal windows
only those of the slice's smallest document travel.  A passage that stands in a third of
all documents so sends its bucket one string per slice, not one per document.

A frequent three-word phrase can be the minimiser of very many different windows.  Buckets
that a sample of the documents shows to be overfull are divided by a hash of the whole
window: equal windows still meet, so the sample decides on the sizes but not on the result.
"""

from __future__ import annotations

import hashlib
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.shared import block_count, text_slices

WINDOW_WORDS = 13
MINIMISER_WORDS = 3
# Bytes of text whose windows make up one bucket, on average.
BUCKET_BYTES = 4 << 20
# Bytes of packed strings from which a bucket is divided, and which its parts hold on average.
FULL_BYTES = 32 << 20
PART_BYTES = 12 << 20
# One in so many documents is measured for that.
SAMPLE = 16
# Distinct words whose hashes a task remembers at once.
VOCABULARY = 1 << 18

_MIX = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier, spreads sums over all 64 bits
# Of each packed string: document id, first word, number of words.
_PACKED = (np.int64, np.int32, np.int32)


class _Vocabulary(dict):
    """Number of each distinct word; ``hashes`` holds the words' 64-bit hashes by number."""

    def __init__(self) -> None:
        self.hashes = array("Q")

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.hashes.append(xxhash.xxh64_intdigest(word))
        return number


def _rolling(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive values, in order."""
    out = np.zeros(len(values) - width + 1, np.uint64)
    for i in range(width):
        out += values[i : i + len(out)]
        out *= _MIX
        out ^= out >> np.uint64(29)
    return out


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _repeated_windows(words: np.ndarray, window: np.ndarray, owner: np.ndarray, k: int) -> np.ndarray:
    """Those of ``window`` whose ``k`` words also start in a document smaller than their own.

    ``words`` are numbers of distinct words; ``window`` holds the place of each window's
    first word, ascending, and ``owner`` its document.
    """
    key = _rolling(words, k)[window]
    # Most windows stand alone in their slot of a hash table, and need no sorting.
    slot = (key >> np.uint64(64 - max(1, (2 * len(key)).bit_length()))).astype(np.int64)
    crowded = np.bincount(slot)[slot] > 1
    key, window, owner = key[crowded], window[crowded], owner[crowded]
    if not len(window):
        return window
    order = np.argsort(key, kind="stable")
    key = key[order]
    group = np.cumsum(np.append(False, key[1:] != key[:-1]))
    shared = np.bincount(group)[group] > 1
    window, owner, group = window[order][shared], owner[order][shared], group[shared]
    if not len(window):
        return window
    # Equal hashes are only a hint: the words themselves decide.
    leader = window[np.searchsorted(group, group)]
    if any((words[window + i] != words[leader + i]).any() for i in range(k)):
        rows = np.stack([words[window + i] for i in range(k)], axis=1)
        group = np.unique(rows, axis=0, return_inverse=True)[1].ravel()
    first_doc = np.full(group.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(first_doc, group, owner)
    return np.sort(window[owner > first_doc[group]])


def _joined_ranges(window: np.ndarray, text: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """First window, and number of words covered, of each run of windows in a row of one text.

    ``text`` numbers the text that each word of the slice or bucket belongs to.
    """
    inner = (np.diff(window) == 1) & (np.diff(text[window]) == 0)
    opens, closes = np.append(True, ~inner)[: len(window)], np.append(~inner, True)[: len(window)]
    return window[opens], window[closes] - window[opens] + k


def pack_windows(
    batch: pa.RecordBatch, buckets: int, k: int, vocabulary: _Vocabulary, parts: dict[int, int]
) -> pa.RecordBatch:
    """The windows of a slice of documents: ``packed``, one compressed row per bucket.

    ``parts`` tells into how many parts an overfull bucket is divided; each of its windows
    is a string of its own.  Parts are numbered from ``buckets`` on.

    Windows that repeat a smaller document of the slice are not sent; one more row holds
    their word ranges in ``ranges``.
    """
    names = ["bucket", "packed", "ranges"]
    ids, texts = batch.column("id").to_numpy(zero_copy_only=False), batch.column("text").to_pylist()
    split = [(i, w) for i, t in zip(ids, texts) if len(w := (t or b"").split()) >= k]
    if not split:
        return pa.record_batch([pa.array([], pa.int64()), *[pa.array([], pa.binary())] * 2], names=names)
    lengths = np.array([len(w) for _, w in split])
    words = [w for _, doc in split for w in doc]
    numbers = np.fromiter(map(vocabulary.__getitem__, words), np.uint64, len(words))
    values = np.array(vocabulary.hashes, np.uint64)[numbers]
    least = _sliding_min(_rolling(values, MINIMISER_WORDS), k - MINIMISER_WORDS + 1)
    doc = np.repeat(np.arange(len(split)), lengths)
    doc_ids, doc_starts = np.array([i for i, _ in split], np.int64), np.cumsum(lengths) - lengths
    inside = doc[: len(least)] == doc[k - 1 :]
    windows = np.flatnonzero(inside)
    repeated = _repeated_windows(numbers, windows, doc_ids[doc[windows]], k)
    inside[repeated] = False
    home = (least % np.uint64(buckets)).astype(np.int64)
    divided = np.isin(home, list(parts))
    fresh = np.append(True, (least[1:] != least[:-1]) | ~inside[:-1]) | divided
    first = np.flatnonzero(fresh & inside)
    # A run ends before the next run or before the first window that is not sent.
    stops = np.append(np.flatnonzero(fresh | ~inside), len(least))
    last = stops[np.searchsorted(stops, first, "right")]
    text = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    begins = np.append(0, ends)
    bucket = home[first]
    if len(alone := np.flatnonzero(divided[first])):
        count = np.array([parts[b] for b in bucket[alone].tolist()], np.uint64)
        bucket[alone] += buckets * (1 + (_rolling(values, k)[first[alone]] % count).astype(np.int64))
    order = np.argsort(bucket, kind="stable")
    first, last, bucket = first[order], last[order] + k - 1, bucket[order]
    head = doc_ids[doc[first]], first - doc_starts[doc[first]], last - first
    strings = [text[a : b - 1] for a, b in zip(begins[first].tolist(), ends[last - 1].tolist())]
    cuts = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(bucket)).tolist()
    rows = []
    for a, b in zip(cuts, cuts[1:]):
        columns = b"".join(column[a:b].astype(kind).tobytes() for column, kind in zip(head, _PACKED))
        raw = (b - a).to_bytes(8, "little") + columns + b" ".join(strings[a:b])
        rows.append(len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True))
    places, ranges = bucket[cuts[:-1]].tolist(), [None] * len(rows)
    if len(repeated):
        at, covered = _joined_ranges(repeated, doc, k)
        start = at - doc_starts[doc[at]]
        places.append(int(doc_ids[doc[at[0]]]) % buckets)  # any bucket will do
        ranges.append(np.stack([doc_ids[doc[at]], start, start + covered]).tobytes())
        rows.append(None)
    return pa.record_batch([pa.array(places, pa.int64()), pa.array(rows, pa.binary()), pa.array(ranges, pa.binary())], names=names)


def _unpack(row: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
    """Document ids, first words, word counts, and the text of all packed strings of a row."""
    data = pa.decompress(row[8:], int.from_bytes(row[:8], "little"), "zstd", asbytes=True)
    n, at = int.from_bytes(data[:8], "little"), 8
    columns = []
    for kind in _PACKED:
        columns.append(np.frombuffer(data, kind, n, at))
        at += columns[-1].nbytes
    return *columns, data[at:]


def repeated_ranges(packed: list[bytes], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word ranges ``doc, first, end`` covered by windows that start in a smaller document too."""
    docs, starts, counts, texts = zip(*map(_unpack, packed))
    doc, start, count = np.concatenate(docs), np.concatenate(starts), np.concatenate(counts)
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    words = np.concatenate([
        np.fromiter(map(numbers.__getitem__, w), np.uint64, len(w)) for w in (t.split() for t in texts)
    ])
    string = np.repeat(np.arange(len(doc)), count)
    window = np.flatnonzero(string[: len(words) - k + 1] == string[k - 1 :])
    window = _repeated_windows(words, window, doc[string[window]], k)
    at, covered = _joined_ranges(window, string, k)
    first = at - (np.cumsum(count) - count)[string[at]] + start[string[at]]
    return doc[string[at]], first, first + covered


def overfull_buckets(rows: DataFrame, buckets: int, k: int) -> dict[int, int]:
    """Number of parts for each bucket of more than ``FULL_BYTES``, judged by a sample of ``rows``.

    At most one entry per ``FULL_BYTES`` of packed strings.
    """

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sent = pack_windows(batch, buckets, k, _Vocabulary(), {}).select(["bucket", "packed"])
            sizes = [int.from_bytes(p[:8], "little") if p else 0 for p in sent.column("packed").to_pylist()]
            yield pa.record_batch([sent.column("bucket"), pa.array(sizes, pa.int64())], names=["bucket", "size"])

    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLE)) == 0).mapInArrow(measure, "bucket long, size long")
    sizes = sample.groupBy("bucket").agg((F.sum("size") * SAMPLE).alias("size")).where(F.col("size") > FULL_BYTES)
    # Sent one by one, the windows of a string take up to ``k`` words each instead of sharing them.
    return {r["bucket"]: 1 + r["size"] * k // (3 * PART_BYTES) for r in sizes.collect()}


def find_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_words: int = WINDOW_WORDS
) -> DataFrame:
    """``id, first, stop``: word ranges of a document whose windows start in a smaller one too.

    Ranges may overlap.  Ids are integers; rows without an id or text have no windows.
    """
    k = window_words
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    rows = rows.where("id IS NOT NULL AND text IS NOT NULL")
    buckets = block_count(rows, "text", BUCKET_BYTES)
    parts = overfull_buckets(rows, buckets, k)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _Vocabulary()
        for batch in text_slices(batches):
            yield pack_windows(batch, buckets, k, vocabulary, parts)
            if len(vocabulary) > VOCABULARY:
                vocabulary = _Vocabulary()

    def search(bucket: pa.Table) -> pa.Table:
        known = [np.frombuffer(r, np.int64).reshape(3, -1) for r in bucket.column("ranges").drop_null().to_pylist()]
        packed = bucket.column("packed").drop_null().to_pylist()
        found = [np.stack(repeated_ranges(packed, k))] if packed else []
        return pa.table(list(np.concatenate(known + found, axis=1)), names=["id", "first", "stop"])

    packed = rows.mapInArrow(pack, "bucket long, packed binary, ranges binary")
    return packed.groupBy("bucket").applyInArrow(search, "id long, first long, stop long")


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_words: int = WINDOW_WORDS
) -> DataFrame:
    """One row per input row: id, ``kept_text``, ``n_words``, ``n_removed``, ``kept_sha256``.

    Removes each word covered by a window of ``window_words`` consecutive words that also
    starts in a document with a smaller id, judged on the input texts.  Words are runs
    without ASCII white space.  If words were removed, ``kept_text`` joins the others by
    one space, else it is the text itself; the digest is always over the joined words.

    A NULL text has no words and stays NULL.  A row without an id is left whole.  Rows
    repeated under one id are one document.
    """
    return _cut_repeats(docs, id_col, text_col, window_words, []).withColumnRenamed("id", id_col)


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_words: int = WINDOW_WORDS
) -> DataFrame:
    """``docs`` in its own columns, with the words left by :func:`remove_repeats` as texts."""
    others = [c for c in docs.columns if c not in (id_col, text_col)]
    cut = _cut_repeats(docs, id_col, text_col, window_words, others)
    source = {id_col: "id", text_col: "kept_text"} | {c: f"carried{i}" for i, c in enumerate(others)}
    return cut.select(*[F.col(source[c]).alias(c) for c in docs.columns])


def _cut_repeats(docs: DataFrame, id_col: str, text_col: str, k: int, others: list[str]) -> DataFrame:
    """The result of :func:`remove_repeats`, and the columns ``others`` as ``carried0`` and on."""
    carried = [F.col(f"`{c}`").alias(f"carried{i}") for i, c in enumerate(others)]
    names = [f"carried{i}" for i in range(len(others))]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"), *carried)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            out = []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
                words = (text or b"").split()
                n = len(words)
                if ranges:
                    keep = np.ones(n, bool)
                    for r in ranges:
                        keep[r["first"] : r["stop"]] = False
                    words = [words[i] for i in np.flatnonzero(keep).tolist()]
                joined = b" ".join(words)
                out.append((text if len(words) == n else joined, n, n - len(words), hashlib.sha256(joined).hexdigest()))
            texts, totals, removed, digests = zip(*out)
            yield pa.record_batch(
                [batch.column("id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(digests), *(batch.column(c) for c in names)],
                names=["id", "kept_text", "n_words", "n_removed", "kept_sha256", *names],
            )

    ranges = (
        find_repeats(docs, id_col, text_col, k)
        .groupBy("id")
        .agg(F.collect_set(F.struct("first", "stop")).alias("ranges"))
    )
    result = StructType.fromDDL("id long, kept_text string, n_words long, n_removed long, kept_sha256 string")
    result = StructType(result.fields + rows.select(names).schema.fields)
    return rows.join(ranges, "id", "left").mapInArrow(cut, result)
