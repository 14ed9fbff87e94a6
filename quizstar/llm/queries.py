"""The corpus operators applied to whole tables: functions of (spark, source folder)."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizstar.llm import byte_repeats, decontaminate, languages, merkle, mixing, near_duplicates, quality, recompression, toxicity, warc
from quizstar.llm import search as lexical
from quizstar.llm import token_files as tokens_of

END_OF_DOCUMENT = 2

#: Domains of the labelled table: 0 clean, 1 poor, 2 toxic; and the shares of tokens they shall have.
DOMAIN = "case when toxic = 1 then 2 when quality = 0 then 1 when quality = 1 then 0 end"
DOMAIN_SHARES = [0.94, 0.02, 0.04]


def tokenizer() -> str:
    """The tokenizer's file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality signals of every document and whether the rules keep it."""
    return quality.quality_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    labels = _table(spark, folder, "labels")
    return toxicity.grade_documents(_table(spark, folder, "documents"), labels, F.col("toxic"))


def domain_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that clean, poor and toxic text meet their target shares."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return mixing.mix_rates(docs, labels, F.expr(DOMAIN), DOMAIN_SHARES)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with the place and the edits."""
    return decontaminate.leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as grammar-compressed token files: each one's place, length and checksum as read back."""
    files = tokens_of.write_token_files(_table(spark, folder, "documents"), tokenizer(), END_OF_DOCUMENT)
    return tokens_of.read_token_files(files)


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as seekable web archives and read back: payload sizes, digests and revisits."""
    return warc.read_bundles(warc.write_bundles(_table(spark, folder, "pages"))).drop("url")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to at least 85 percent."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without runs of 35 words that occur elsewhere."""
    left = recompression.remove_repeated_words(_table(spark, folder, "documents"))
    return left.select("doc_id", F.col("n_tokens").alias("n_words"), "n_removed", "kept_sha256")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur elsewhere."""
    left = byte_repeats.remove_repeated_bytes(_table(spark, folder, "documents"))
    return left.select("doc_id", F.col("n_tokens").alias("n_bytes"), "n_removed", "n_spans", "kept_sha256")


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by its words."""
    return lexical.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=20)


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that state theirs."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = languages.identify(docs, languages.fit_languages(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of the documents and, per document, its proof against a changed text.

    A third of the documents have the capitals A to Z of their text lower-cased before their
    proof is checked, which it must notice.
    """
    docs = _table(spark, folder, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    changed = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = docs.select("lang", "doc_id", merkle.leaf_hash(*fields, F.col("text")).alias("hash"),
                         F.when(tampered, merkle.leaf_hash(*fields, changed)).alias("changed"))
    manifest = merkle.write_manifest(leaves, "lang", "doc_id")
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
    proven = merkle.proofs(manifest).select(
        "doc_id", F.col("hash").alias("leaf"), "subroot", F.lit(manifest.root).cast("string").alias("root"),
        merkle.digest(siblings).alias("proof_sha256"),
        merkle.folded_root(F.coalesce("changed", "hash"), F.col("proof")).alias("folded_root"))
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
