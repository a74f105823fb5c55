"""Exact duplicates: rows grouped by a 128-bit content hash, bytes compared inside groups.

Built from DataFrame functions only.  Grouping by hash and text combines copies before
the shuffle, so a text that fills a third of the table sends one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.shared import stored

KEEP = {"smallest": F.min, "largest": F.max}


def content_hash(text: Column) -> Column:
    """The MD5 digest of a text's UTF-8 bytes, as 16 bytes."""
    return F.unhex(F.md5(text))


def copy_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    hash_text: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """One row per input row: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Two rows belong together only if all bytes of their texts agree; texts that merely
    share a hash stay apart.  The smallest (or largest) id of a group stays.

    A NULL text counts as empty.  A row without an id stays only if no row of its group
    has one.  A row repeated with its id gets the same answer each time.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    # Grouping by the text itself compares bytes: a hash collision gives two groups.
    groups = (
        rows.groupBy(hash_text(F.col("text")).alias("hash"), "text")
        .agg(KEEP[keep]("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select("hash", F.sha2("text", 256).alias("sha256"), "keep_id", "group_size")
    )
    copies = stored(groups, "copy-groups")
    keyed = rows.select(
        "doc_id", hash_text(F.col("text")).alias("hash"), F.sha2("text", 256).alias("sha256")
    )
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return keyed.join(copies, ["hash", "sha256"], "left").select(
        F.col("doc_id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )


def drop_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """``docs`` with one row left of each set of equal texts, in its own columns.

    The row with the smallest (or largest) id stays; among rows that share that id, the
    one that sorts first (or last) by the other columns.  NULL and empty texts are equal.
    """
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(c for c in docs.columns if c not in (id_col, text_col))]
    text = F.coalesce(F.col(text_col), F.lit(""))
    # A leading flag ranks rows without an id behind all others.
    has_id = F.col(id_col).isNotNull() if keep == "largest" else F.col(id_col).isNull()
    row = F.struct(has_id.alias("rank"), F.col(id_col).alias("id"), *others)
    best = docs.groupBy(content_hash(text).alias("hash"), text.alias("body")).agg(KEEP[keep](row).alias("row"))
    fields = iter(range(len(others)))
    return best.select(*[
        F.col("row.id").alias(c) if c == id_col
        else F.col("body").alias(c) if c == text_col
        else F.col(f"row.c{next(fields)}").alias(c)
        for c in docs.columns
    ])
