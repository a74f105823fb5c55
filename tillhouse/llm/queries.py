"""Corpus jobs over a folder of tables: ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each takes ``(spark, data_dir)`` and applies one operator to a whole table.  Tokenizer
files are looked up in the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe_codec import encode_digests
from tillhouse.llm.collocations import collocations
from tillhouse.llm.exact_dedup import copy_groups
from tillhouse.llm.feature_digest import digest_with_edit
from tillhouse.llm.hard_negatives import hard_negatives, whole_vector
from tillhouse.llm.license_scan import scan_licenses
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.page_text import extract_pages
from tillhouse.llm.quality_rules import judge_quality
from tillhouse.llm.repeated_passages import remove_repeats
from tillhouse.llm.simhash import near_duplicates
from tillhouse.llm.token_counts import token_counts
from tillhouse.llm.toxicity import score_documents

CONTEXT_TOKENS = 512


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return near_duplicates(table(spark, data_dir, "documents"))


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat a passage of an earlier one, and what is left."""
    return remove_repeats(table(spark, data_dir, "documents")).drop("kept_text")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds one context."""
    return token_counts(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), CONTEXT_TOKENS)


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(table(spark, data_dir, "documents"))


def held_out_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels.

    ``held_out`` marks the documents whose labels are left out of training.
    """
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    labels = table(spark, data_dir, "labels").where(~held_out)
    scored = score_documents(table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens stand in the training sequences."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(table(spark, data_dir, "pages"))


def document_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similarity digest of every document, compared with an edited form and the next document."""
    return digest_with_edit(table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which row of each set of equal documents stays: the one with the largest id."""
    return copy_groups(table(spark, data_dir, "documents"), keep="largest")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return encode_digests(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of every language."""
    return collocations(table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it is kept."""
    return judge_quality(table(spark, data_dir, "documents"))


def mined_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector.

    Components become whole 256ths.  Every seventh vector counts under the next of the ten
    labels, so that some near copies carry different labels.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, data_dir, "embeddings").select(
        "vec_id", label.alias("label"), whole_vector(F.col("embedding"), 256).alias("vector")
    )
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)
