"""The corpus pipeline: from raw documents to token ids for language-model training.

Each stage takes the session, the documents that the stage before kept and the
folder of all tables, and works on every one of them.  All but the last return
the columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm import byte_bpe, decontamination, language_id, line_dedup, simhash
from linkflow.llm.common import store_step
from linkflow.sources.tables import read_table

# Pre-tokens that a Python worker remembers: fewer than usual, since workers of earlier stages are still in memory.
REMEMBERED = 200_000


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def recognised_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised."""
    return language_id.keep_identified(docs)


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that many sources repeat; one copy of each line stays."""
    return _with_length(line_dedup.remove_boilerplate(docs)).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return _with_length(decontamination.remove_benchmark_text(docs, read_table(spark, folder, "benchmark")))


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with packed token ids; ``text`` is what those ids decode to."""
    tokens = byte_bpe.encode_and_decode(docs, remembered=REMEMBERED)
    return tokens.withColumn("text", F.col("decoded").cast("string")).drop("decoded")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", recognised_language),
    ("line de-duplication", without_boilerplate),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_text),
    ("byte-level BPE", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs, _ = store_step(stage(spark, docs, folder), "corpus")
    return docs
