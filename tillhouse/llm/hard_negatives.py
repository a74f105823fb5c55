"""Hard negatives for contrastive training: near vectors of another label.

Every anchor is searched against all vectors, block by block, with Fagin's threshold
algorithm.  A block keeps one list of its rows per dimension, sorted by that component.  An
anchor reads each list from the end where the component adds most to its score, and scores
the rows it meets.  The components at the current depth bound the score of every row not met
yet, so the search stops once that bound is below the worst score still wanted.

Vectors hold whole numbers and scores are exact inner products, so equal scores are true
ties.  In a block's task memory stay the block and one batch of anchors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.shared import stored

# Rows of a block, on average.
BLOCK_ROWS = 1 << 17
# List entries read per dimension in the first round, and how much further each round reads.
FIRST_DEPTH = 8
DEEPER = 8


def whole_vector(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; NULL if one is NULL or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class CandidateLists:
    """The rows of one block, with a sorted list per dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.lists = np.argsort(vectors, axis=0, kind="stable").astype(np.int32)

    def search(self, anchor: np.ndarray, enough: Callable[[np.ndarray, np.ndarray, int], bool]) -> tuple[np.ndarray, np.ndarray]:
        """Rows met and their scores.

        ``enough(rows, scores, bound)`` ends the search, ``bound`` being the most that any
        other row can score.  Where a further round would read more entries than the block
        has rows, all rows left are scored instead.
        """
        n = len(self.ids)
        used = np.flatnonzero(anchor)
        met = np.zeros(n, bool)
        scores = np.zeros(n, np.int64)
        start, depth = 0, FIRST_DEPTH
        while depth * len(used) < n:
            entries = np.arange(start, depth)[:, None]
            entries = np.where(anchor[used] > 0, n - 1 - entries, entries)
            rows = self.lists[entries, used]
            bound = int(self.vectors[rows[-1], used] @ anchor[used])
            rows = np.unique(rows)
            rows = rows[~met[rows]]
            scores[rows] = self.vectors[rows] @ anchor
            met[rows] = True
            rows = np.flatnonzero(met)
            if enough(rows, scores[rows], bound):
                return rows, scores[rows]
            start, depth = depth, depth * DEEPER
        return np.arange(n), (self.vectors @ anchor).astype(np.int64)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, equal ones by smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; missing components are 0."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _number_type(largest: int, width: int) -> type:
    """The fastest type in which every inner product is exact."""
    most = max(1, largest) ** 2 * width
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64


def _against_blocks(
    rows: DataFrame,
    anchors: DataFrame,
    answer: Callable[[CandidateLists, np.ndarray, dict], list[tuple]],
    result: str,
) -> DataFrame:
    """``answer(lists, vector, anchor)`` of every anchor for every block of ``rows``."""
    n, width, largest = rows.agg(
        F.count(F.lit(1)), F.max(F.size("vector")), F.max(F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector"))))
    ).first()
    blocks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(n / BLOCK_ROWS))
    width, exact = width or 0, _number_type(largest or 0, width or 0)
    names = [part.split()[0] for part in result.split(", ")]
    schema = pa.schema([(name, pa.int64()) for name in names])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, lists = None, [], None
        for whole in batches:
            changes = np.flatnonzero(np.diff(whole.column("block").to_numpy())) + 1
            for start, end in zip([0, *changes], [*changes, whole.num_rows]):
                batch = whole.slice(start, end - start)
                if batch.num_rows and batch.column("block")[0].as_py() != block:
                    block, parts, lists = batch.column("block")[0].as_py(), [], None
                is_anchor = batch.column("is_anchor").to_numpy(zero_copy_only=False)
                first = int(np.searchsorted(is_anchor, True))
                if first:
                    parts.append(batch.slice(0, first))
                batch = batch.slice(first)
                if not batch.num_rows or not (parts or lists):
                    continue
                if lists is None:
                    table = pa.Table.from_batches(parts).combine_chunks()
                    lists, parts = CandidateLists(
                        table["id"].to_numpy(), table["label"].to_numpy(),
                        _matrix(table["vector"].combine_chunks(), width).astype(exact),
                    ), []
                vectors = _matrix(batch.column("vector"), width).astype(exact)
                found = []
                for vector, anchor in zip(vectors, batch.drop_columns(["vector"]).to_pylist()):
                    found += answer(lists, vector, anchor)
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in found], schema)

    positives = "array<struct<id: bigint, score: bigint>>"
    stay = rows.select(
        F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.lit(False).alias("is_anchor"),
        "id", "label", "vector", F.lit(None).cast(positives).alias("positives"),
    )
    sent = anchors.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.lit(True).alias("is_anchor"),
        "id", "label", "vector", "positives",
    )
    dealt = stay.unionByName(sent).repartition(blocks, "block").sortWithinPartitions("block", "is_anchor")
    return dealt.mapInArrow(run, result)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
) -> DataFrame:
    """Hard negatives of every anchor: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are the other rows of its label with the highest scores.  For each of
    them the negatives are the best rows of other labels that score at most as much as the
    positive and at least ``least_percent`` of it.  Equal scores go by smaller id.

    ``vectors`` holds whole numbers, in the id, label and components, small enough for inner
    products to fit 64 bits.  Rows with a NULL id, label, vector or component take no part; of
    rows that share an id, the one with the greatest label and vector counts.  Shorter vectors
    count as filled up with zeros.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<bigint>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    rows = rows.groupBy("id").agg(F.max(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    rows = stored(rows, "vectors")
    anchors = rows.where("anchor").select("id", "label", "vector", F.lit(None).cast("array<struct<id: bigint, score: bigint>>").alias("positives"))

    def nearest_alike(lists: CandidateLists, vector: np.ndarray, anchor: dict) -> list[tuple]:
        alike = (lists.labels == anchor["label"]) & (lists.ids != anchor["id"])

        def enough(met: np.ndarray, scores: np.ndarray, bound: int) -> bool:
            return np.count_nonzero(scores[alike[met]] > bound) >= positives

        met, scores = lists.search(vector, enough)
        met, scores = met[alike[met]], scores[alike[met]]
        best = _best(lists.ids[met], scores, positives)
        return [(anchor["id"], int(i), int(s)) for i, s in zip(lists.ids[met[best]], scores[best])]

    found = _against_blocks(rows, anchors, nearest_alike, "anchor_id long, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    chosen = found.withColumn("place", place).where(F.col("place") <= positives)
    chosen = chosen.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    searched = stored(
        anchors.drop("positives").join(chosen.withColumnRenamed("anchor_id", "id"), "id"), "anchors"
    )

    def nearest_others(lists: CandidateLists, vector: np.ndarray, anchor: dict) -> list[tuple]:
        others = lists.labels != anchor["label"]
        windows = {p["score"]: -(-least_percent * p["score"] // 100) for p in anchor["positives"]}

        def enough(met: np.ndarray, scores: np.ndarray, bound: int) -> bool:
            scores = scores[others[met]]
            return all(
                bound < least or np.count_nonzero((scores > bound) & (scores <= most)) >= negatives
                for most, least in windows.items()
            )

        met, scores = lists.search(vector, enough)
        near = others[met] & (scores >= min(windows.values())) & (scores <= max(windows))
        ids, scores = lists.ids[met[near]], scores[near]
        out = []
        for positive in anchor["positives"]:
            inside = np.flatnonzero((scores <= positive["score"]) & (scores >= windows[positive["score"]]))
            best = inside[_best(ids[inside], scores[inside], negatives)]
            out += [(anchor["id"], positive["id"], int(i), positive["score"], int(s)) for i, s in zip(ids[best], scores[best])]
        return out

    found = _against_blocks(
        rows, searched, nearest_others,
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
