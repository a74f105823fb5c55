"""Packing tokenized documents into training sequences of one length.

Every task keeps a fixed number of open sequences.  A document's tokens go to the open
sequence they fit best; if they fit none, they first fill up the fullest, which is then
done.  What tasks leave open at their end is packed again, many tasks' rests together,
and the last rest is cut at powers of two, so no sequence needs padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.shared import stored, text_slices
from tillhouse.llm.word_pieces import shared_word_pieces

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 32
END_ID = 1
# Tasks whose open sequences are packed again together.
MERGED_TASKS = 64

# Words of the lower-casing tokenizer; white space separates them and is dropped.
WORD = r"\p{L}++|'s|'t|'re|'ve|'m|'ll|'d|\p{N}|[^\s\p{L}\p{N}]+"
# Up to U+012F lower case and composed form are the same in every library.
FOREIGN = r"[^\x00-į]"

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@dataclass
class Piece:
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.doc_id, self.start, self.doc_tokens, self.ids[:at]),
            Piece(self.doc_id, self.start + at, self.doc_tokens, self.ids[at:]),
        )


@dataclass
class Packer:
    """Bounded-space best-fit packing; finished sequences collect in ``done``."""

    size: int = SEQUENCE_TOKENS
    most_open: int = OPEN_SEQUENCES
    open: list[tuple[int, list[Piece]]] = field(default_factory=list)  # free tokens, pieces
    done: list[list[Piece]] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        while len(piece.ids) > self.size:
            head, piece = piece.cut(self.size)
            self.done.append([head])
        n = len(piece.ids)
        fits = [i for i, (free, _) in enumerate(self.open) if free >= n]
        if fits:
            best = min(fits, key=lambda i: self.open[i][0])
            self._put(best, piece)
        elif len(self.open) < self.most_open:
            self.open.append((self.size, []))
            self._put(len(self.open) - 1, piece)
        else:
            fullest = min(range(len(self.open)), key=lambda i: self.open[i][0])
            head, rest = piece.cut(self.open[fullest][0])
            self._put(fullest, head)
            self.add(rest)

    def _put(self, i: int, piece: Piece) -> None:
        free, pieces = self.open[i]
        pieces.append(piece)
        self.open[i] = (free - len(piece.ids), pieces)
        if not self.open[i][0]:
            self.done.append(self.open.pop(i)[1])

    def finish(self) -> None:
        """Close all open sequences: full ones first, then lengths that are powers of two."""
        rest = [piece for _, pieces in self.open for piece in pieces]
        total = sum(len(p.ids) for p in rest)
        self.open = []
        while rest:
            room = self.size if total >= self.size else 1 << (total.bit_length() - 1)
            total -= room
            sequence = []
            while room:
                piece = rest.pop(0)
                if len(piece.ids) > room:
                    piece, tail = piece.cut(room)
                    rest.insert(0, tail)
                sequence.append(piece)
                room -= len(piece.ids)
            self.done.append(sequence)


def _rows(sequences: list[list[Piece]], first_id: int, keep_ids: bool) -> pa.RecordBatch:
    rows = []
    for number, pieces in enumerate(sequences, first_id):
        offset = 0
        for p in pieces:
            ids = p.ids.astype("<u4").tobytes()
            rows.append((p.doc_id, p.start, len(p.ids), zlib.crc32(ids), p.doc_tokens, number, offset,
                         ids if keep_ids else None))
            offset += len(p.ids)
    kinds = [pa.int64()] * 7 + [pa.binary()]
    names = [c.split()[0] for c in PIECE.split(", ")] + ["open_ids"]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of a document: where it stands in its document and in its sequence.

    Columns: id, ``start`` (the document's tokens before the piece), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``.  Each document ends with
    the token id 1.  Sequences hold 2048 tokens, the last few of a merge a power of two.

    ``tokenizer_file`` is a lower-casing BPE file of the ``tokenizers`` library, at a path
    every executor can open.  A NULL or empty text is the end token alone.  Ids are
    integers and may be NULL or repeat.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared_word_pieces(tokenizer_file, WORD, lower=True, foreign=FOREIGN)
        packer, number = Packer(), TaskContext.get().partitionId() << 32
        for batch in text_slices(batches):
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                found = words.words(text)
                ids = words.whole(text) if found is None else b"".join(map(words.__getitem__, found))
                tokens = np.frombuffer(ids + END_ID.to_bytes(4, "little"), "<u4")
                packer.add(Piece(doc_id, 0, len(tokens), tokens))
            if packer.done:
                yield _rows(packer.done, number, keep_ids=False)
                number += len(packer.done)
                packer.done = []
        if packer.open:
            yield _rows([pieces for _, pieces in packer.open], number, keep_ids=True)

    def merge(key: tuple[pa.Scalar], rests: pa.Table) -> pa.Table:
        packer = Packer()
        columns = ("doc_id", "start", "doc_tokens", "open_ids")
        for doc_id, start, total, ids in zip(*(rests.column(c).to_pylist() for c in columns)):
            packer.add(Piece(doc_id, start, total, np.frombuffer(ids, "<u4")))
        packer.finish()
        # Above every id that a task of the first pass can give.
        first_id = (1 << 62) + (key[0].as_py() << 32)
        return pa.Table.from_batches([_rows(packer.done, first_id, keep_ids=False)]).drop_columns(["open_ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    packed = stored(rows.mapInArrow(pack, f"{PIECE}, open_ids binary"), "packed")
    group = F.shiftright("sequence_id", 32) / MERGED_TASKS
    merged = (
        packed.where("open_ids IS NOT NULL")
        .withColumn("merge_group", group.cast("long"))
        .groupBy("merge_group")
        .applyInArrow(merge, PIECE)
    )
    return packed.where("open_ids IS NULL").drop("open_ids").union(merged).withColumnRenamed("doc_id", id_col)
