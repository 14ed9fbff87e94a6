"""Prepares training data from a document table, one filtering or shaping step at a time.

``STAGES`` lists the steps in order. Each takes (spark, docs, source folder), works on all
that the step before it kept, and returns the documents to go on with; the last writes
them as token files and returns where each document's ids lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizstar.llm import decontaminate, mixing, near_duplicates, quality, token_files
from quizstar.llm.queries import DOMAIN, DOMAIN_SHARES, END_OF_DOCUMENT, tokenizer
from quizstar.session import materialize

#: Clean text is the reference for the mix: it all stays, and this surplus keeps the rates
#: of documents that are almost surely clean from falling below one.
SURPLUS = 1.05


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Thin out poor and toxic text where it exceeds its share of the tokens."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return mixing.thin_out(docs, labels, F.expr(DOMAIN), DOMAIN_SHARES, whole=0, surplus=SURPLUS)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files and return each document's place in them, as read back."""
    return token_files.read_token_files(token_files.write_token_files(docs, tokenizer(), END_OF_DOCUMENT))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("domain mix", mix_domains),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents in ``folder``, writing each one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), "pipeline-" + name.replace(" ", "-"))
    return docs
