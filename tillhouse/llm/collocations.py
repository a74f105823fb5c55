"""Collocations: word sequences that occur together far more often than apart.

Frequent phrases of up to four words are found by dynamic itemset counting.  The corpus is
cut into shards that are scanned in turn, over and over.  Words are counted from the start;
a longer phrase joins in as soon as both phrases it consists of (without its last word,
without its first) have reached the threshold, whatever shard is next, and is counted until
every shard has been scanned once since.  So all lengths are counted side by side, and only
phrases that can still be frequent are shuffled.

Scans learn which phrases have reached the threshold from a table of fixed size, which holds
for each hash value the scan from which it counts.  Two phrases with one hash value may let a
phrase in that need not be counted; its count is right all the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.shared import SLICE_BYTES, shuffles_removed, stored, text_slices

MIN_COUNT = 30
MAX_WORDS = 4
TOP = 2000
UNKNOWN_LANG = "und"
# More shards let long phrases start earlier but carry unfinished counts through more scans.
SHARDS = 2
# Size of the table of hash values.
SLOT_BITS = 24
NEVER = np.iinfo(np.uint8).max

# Lower-cases A-Z and turns characters that end a piece into a byte that UTF-8 never uses.
BREAK = b"\xff"
ENDS = b".,;:!?\n\x0b\x0c\r"
CLEAN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + ENDS, b"abcdefghijklmnopqrstuvwxyz" + BREAK * len(ENDS)
)
# Rows a task hands over at once: a slice can hold millions of different phrases.
BATCH_ROWS = 1 << 16
MIX = np.uint64(0x9E3779B97F4A7C15)
# Codec of stored intermediates: they are written once and read in few scans.
CODEC = "zstd"
# Slices of the corpus in one file, which a task may hold at once.
SLICES_PER_FILE = 2


def by_byte(numbers: np.ndarray) -> bytes:
    """32-bit numbers with all their lowest bytes first, then the next ones: small numbers pack well so."""
    return numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_bytes(packed: pa.Buffer) -> np.ndarray:
    """The numbers that :func:`by_byte` packed."""
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<i4").ravel()


def _parts(texts: Iterable[bytes | None]) -> Iterator[bytes]:
    """All texts, cleaned and joined, cut at piece ends into parts of about ``SLICE_BYTES``."""
    whole = BREAK.join(text or b"" for text in texts).translate(CLEAN)
    start = 0
    while start < len(whole):
        end = whole.find(BREAK, start + SLICE_BYTES)
        end = len(whole) if end < 0 else end
        yield whole[start:end]
        start = end


def numbered_words(docs: DataFrame, text_col: str, lang_col: str, shards: int) -> DataFrame:
    """``shard, lang, vocabulary, words, n``: slices of the corpus with words as numbers.

    ``words`` holds positions in ``vocabulary`` packed by :func:`by_byte`, 0 between two pieces;
    ``n`` counts the words.  A NULL language is ``und``; a NULL text is empty.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId()
        for batch in text_slices(batches):
            for lang in pc.unique(batch.column("lang")).to_pylist():
                texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
                for part in _parts(texts.to_pylist()):
                    found = pa.array([BREAK, *part.replace(BREAK, b" " + BREAK + b" ").split()], pa.binary())
                    coded = found.dictionary_encode()
                    words = coded.indices.to_numpy()
                    yield pa.record_batch({
                        "shard": pa.array([turn % shards], pa.int32()),
                        "lang": pa.array([lang], pa.string()),
                        "vocabulary": pa.array([coded.dictionary.to_pylist()], pa.list_(pa.binary())),
                        "words": pa.array([by_byte(words)], pa.binary()),
                        "n": pa.array([np.count_nonzero(words)], pa.int64()),
                    })
                    turn += 1

    rows = docs.select(
        F.coalesce(F.col(lang_col), F.lit(UNKNOWN_LANG)).alias("lang"), F.col(text_col).cast("binary").alias("text")
    )
    return rows.mapInArrow(run, "shard int, lang string, vocabulary array<binary>, words binary, n long")


def _word_hashes(words: Iterable[bytes], lang: str) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(lang)
    return np.array([xxhash.xxh64_intdigest(word, seed) for word in words], np.uint64)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (((hashes ^ (hashes >> np.uint64(32))) * MIX) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _count_active(
    lang: str, vocabulary: pa.Array, words: np.ndarray, since: np.ndarray, scan: int, shards: int, max_words: int
) -> Iterator[pa.RecordBatch]:
    """``lang, phrase, since, n`` of the phrases of one slice that are being counted in this scan."""
    single = _word_hashes(vocabulary.to_pylist(), lang)[words]
    hashes, inside = single, words > 0
    begun = np.zeros(len(words), np.uint8)
    for length in range(1, max_words + 1):
        if length > 1:
            reached = since[_slots(hashes)]
            begun = np.maximum(reached[:-1], reached[1:])
            inside = inside[:-1] & (words[length - 1:] > 0)
            hashes = hashes[:-1] * MIX + single[length - 1:]
        active = np.flatnonzero(inside & (begun <= scan) & (begun.astype(np.int64) + shards > scan))
        if not len(active):
            continue
        code = words[active].astype(np.int64)
        for step in range(1, length):
            if step > 1:  # keeps the numbers small enough for 64 bits
                code = np.unique(code, return_inverse=True)[1]
            code = code * len(vocabulary) + words[active + step]
        _, first, n = np.unique(code, return_index=True, return_counts=True)
        first = active[first]
        del code, active
        for at in range(0, len(first), BATCH_ROWS):
            some = first[at:at + BATCH_ROWS]
            parts = [vocabulary.take(pa.array(words[some + step])) for step in range(length)]
            yield pa.record_batch({
                "lang": pa.repeat(pa.scalar(lang, pa.string()), len(some)),
                "phrase": pc.binary_join_element_wise(*parts, b" ").cast(pa.string()),
                "since": pa.array(begun[some].astype(np.int32)),
                "n": pa.array(n[at:at + BATCH_ROWS].astype(np.int64)),
            })


def _reached(phrases: DataFrame) -> np.ndarray:
    """Slots of the given phrases, collected as bits: at most ``2 ** SLOT_BITS`` of them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            slots = []
            for lang, phrase in zip(batch.column("lang").to_pylist(), batch.column("phrase").to_pylist()):
                words = _word_hashes(phrase.encode().split(b" "), lang)
                slots.append(reduce(lambda a, b: a * MIX + b, np.split(words, len(words))))
            yield pa.record_batch([pa.array(_slots(np.concatenate(slots)))], names=["slot"])

    slots = phrases.select("lang", "phrase").mapInArrow(run, "slot long")
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    words = slots.groupBy(F.expr("slot div 64").alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << (SLOT_BITS - 6), np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return np.unpackbits(bits.view(np.uint8), bitorder="little").astype(bool)


def frequent_phrases(
    corpus: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, shards: int = SHARDS
) -> DataFrame:
    """``lang, phrase, n`` of all phrases that occur ``min_count`` times or more in their language.

    ``corpus`` is a stored result of :func:`numbered_words` with the same ``shards``.
    """
    since = np.full(1 << SLOT_BITS, NEVER, np.uint8)
    counts, finished = None, []
    scan, last = 0, shards - 1
    while scan <= last:
        # Every executor keeps a copy of what its tasks are sent, on disk too, and most slots are empty.
        packed = pa.compress(since, CODEC, asbytes=True)

        def run(batches: Iterable[pa.RecordBatch], packed=packed, scan=scan) -> Iterator[pa.RecordBatch]:
            since = np.frombuffer(pa.decompress(packed, 1 << SLOT_BITS, CODEC), np.uint8)
            for batch in batches:
                for i in range(batch.num_rows):
                    words = from_bytes(batch.column("words")[i].as_buffer())
                    yield from _count_active(
                        batch.column("lang")[i].as_py(), batch.column("vocabulary")[i].values,
                        words, since, scan, shards, max_words,
                    )

        seen = corpus.where(F.col("shard") == scan % shards).select("lang", "vocabulary", "words")
        seen = seen.mapInArrow(run, "lang string, phrase string, since int, n long")
        if counts is not None:
            seen = seen.unionByName(counts.where(F.col("since") + shards > scan))
        totals = seen.groupBy("lang", "phrase", "since").agg(F.sum("n").alias("n"))
        complete = F.col("since") + shards - 1 == scan
        with shuffles_removed(corpus.sparkSession):
            counts = stored(totals.where(~complete | (F.col("n") >= min_count)), "phrase-counts", CODEC)
        finished.append(counts.where(complete))
        extensible = F.size(F.split("phrase", " ")) < max_words
        new = _reached(counts.where((F.col("n") >= min_count) & extensible)) & (since == NEVER)
        scan += 1
        if new.any():
            since = np.where(new, np.uint8(scan), since)
            last = scan + shards - 1
    return reduce(DataFrame.unionByName, finished).where(F.col("n") >= min_count).select("lang", "phrase", "n")


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    top: int = TOP,
) -> DataFrame:
    """The ``top`` collocations of every language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase lies within one piece of a text; pieces end at ``. , ; : ! ?`` and line ends.
    ``a`` counts the phrase, ``l`` and ``r`` the two parts of the cut that scores lowest, ``n``
    all words of the language.  The score is ``2 * a / (l + r)`` in millionths, rounded down.
    A phrase is left out if a longer frequent one holds it in at least 80 % of its places.
    Repeated rows each count.  A NULL language is ``und``.
    """
    corpus = stored(numbered_words(docs, text_col, lang_col, SHARDS), "numbered-words", CODEC, SLICES_PER_FILE)
    sizes = corpus.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = stored(frequent_phrases(corpus, min_count, max_words), "frequent-phrases", CODEC)

    words = F.split("phrase", " ")
    phrases = frequent.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut",
        F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("rest"),
    )
    left = frequent.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = frequent.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    score = F.expr("cast(2000000 as decimal(38,0)) * a div (l + r)").alias("score")
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score, "cut", "l", "r")).alias("lowest")
    )

    inner = phrases.where(F.size("words") > 2).select(
        "lang", "a", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("length")
    ).select("*", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("start")).groupBy(
        "lang", F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("phrase")
    ).agg(F.max("a").alias("longer"))
    own = scored.join(inner, ["lang", "phrase"], "left").where("longer IS NULL OR 100 * longer < 80 * a")

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase"))
    best = own.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
