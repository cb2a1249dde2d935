"""Removal of boilerplate lines: lines that stand on many different sites.

A HyperLogLog sketch of the sites is kept for every line hash and merged by
aggregation.  A line clearly above its threshold is boilerplate, one clearly below
is not; for lines near it the distinct sites are counted exactly.  Of every
boilerplate line the copy in the document with the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm.common import spare_name, store_step
from linkflow.sources.tables import read_table

# A line on this many sites is boilerplate.
MIN_SITES = 3
# Shorter lines may agree by chance and need more sites.
MIN_WORDS = 5
SHORT_LINE_SITES = 4
SKETCH_LOG2 = 8
# Estimates this far from the threshold (relative; three standard errors) are decided by the sketch.
NEAR = 3 * 1.04 / 2 ** (SKETCH_LOG2 / 2)


def _bare(line: Column) -> Column:
    """The line without spaces, tabs, carriage returns or feeds around it."""
    return F.btrim(line, F.lit(" \t\r\x0b\x0c"))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(_bare(line))


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def boilerplate_lines(lines: DataFrame) -> DataFrame:
    """``(line, keeper)`` for line hashes on at least as many sites as they need.

    ``lines`` has ``line``, ``needed`` (the same for equal lines), ``site`` and
    ``doc`` and is read twice.  ``keeper`` is the smallest doc with the line.  Null
    sites are not counted.
    """
    sketched = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_LOG2)).alias("sites"),
        F.min("doc").alias("keeper"),
        F.max("needed").alias("needed"),
    )
    margin = F.greatest(F.lit(1.0), NEAR * F.col("needed"))
    sketched, _ = store_step(sketched.where(F.col("sites") >= F.col("needed") - margin), "line-sites")
    is_sure = F.col("sites") > F.col("needed") + margin
    sure = sketched.where(is_sure).select("line", "keeper")
    near = sketched.where(~is_sure).select("line", "keeper", "needed")
    exact = (
        lines.join(near.select("line"), "line", "left_semi")
        .groupBy("line", "site").agg(F.lit(1).alias("one"))
        .groupBy("line").agg(F.count("site").alias("exact"))
    )
    return sure.union(near.join(exact, "line").where("exact >= needed").select("line", "keeper"))


def remove_boilerplate(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    site: str = "source",
    min_sites: int = MIN_SITES,
    min_words: int = MIN_WORDS,
    short_line_sites: int = SHORT_LINE_SITES,
) -> DataFrame:
    """The same rows and columns, with ``text`` freed of other documents' boilerplate lines.

    Adds ``n_lines_removed``, replacing a column of that name.  Lines are compared
    without blanks around them.  Lines under ``min_words`` words are boilerplate from
    ``short_line_sites`` sites on, others from ``min_sites``; blank lines stay.  Texts
    without such lines stay as they are, nulls included; a text may become empty.
    Rows with a null id are left as they are, repeated rows are treated alike.
    """
    own = docs.select(F.col(doc_id).alias("doc"), F.col(site).alias("site"), F.explode(_lines(F.col(text))).alias("line"))
    n_words = F.size(F.split(_bare(F.col("line")), r"\s+"))
    needed = F.when(n_words < min_words, short_line_sites).otherwise(min_sites).alias("needed")
    site_hash = F.when(F.col("site").isNotNull(), F.xxhash64("site")).alias("site")
    hashed = own.where(F.col("line").rlike(r"\S")).select("doc", site_hash, _line_hash(F.col("line")).alias("line"), needed)
    lines, _ = store_step(hashed, "lines")
    removed = (
        lines.join(boilerplate_lines(lines), "line")
        .where("doc <> keeper")
        .groupBy("doc")
        .agg(F.collect_set("line").alias("lines"))
    )
    key, gone = spare_name(docs, "doc"), spare_name(docs, "lines")
    removed, _ = store_step(removed.toDF(key, gone), "removed-lines")
    # The lines to remove grow with the documents, so they are never sent whole to every executor.
    joined = docs.join(removed.hint("merge"), docs[doc_id] == removed[key], "left")
    is_gone = lambda line: F.array_contains(gone, _line_hash(line))
    kept = F.filter(_lines(F.col(text)), lambda line: ~is_gone(line))
    count = F.size(_lines(F.col(text))) - F.size(kept)
    found = F.col(gone).isNotNull()
    return joined.withColumns(
        {
            "n_lines_removed": F.when(found, count).otherwise(0),
            text: F.when(found, F.array_join(kept, "\n")).otherwise(F.col(text)),
        }
    ).drop(key, gone)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with cross-site boilerplate lines removed, and how many each one lost."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(docs)
