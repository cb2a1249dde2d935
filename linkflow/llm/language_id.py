"""Language identification by Bayesian fusion of several kinds of evidence.

The text speaks through the byte trigrams of its words.  To that come the language
that the page's markup declares, and what is known of the address: the languages
found under the same suffix, domain and host.  These priors are grouped sums over
all rows, and each level is smoothed towards the next wider one, so a host with few
pages is judged by its domain and a new domain by its suffix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm.common import short_batches, store_step, utf8
from linkflow.llm.url_filter import host_of
from linkflow.sources.tables import read_table

# Labelled texts to learn from, for each language (about this many, picked by the hash of the text).
TRAIN_PER_LANGUAGE = 2000
# A text counts as this many independent trigrams at most; more are not more certain.
TEXT_WEIGHT = 60
# Pages of the wider level that a level's own pages weigh against.
SMOOTHING = 5.0
LEAST_PROBABILITY = 0.5

_CODE_BITS = 16
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def trigram_codes(text: bytes) -> np.ndarray:
    """Hashed byte trigrams of the words of a text, in lower case, with a blank around each word."""
    words = text.lower().translate(_LETTERS).split()
    if not words:
        return np.empty(0, np.uint32)
    b = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    return ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(32 - _CODE_BITS)


@dataclass(frozen=True)
class TextModel:
    """Log-likelihood of each trigram code (row) in each language (column)."""

    languages: list[str]
    weights: np.ndarray

    def evidence(self, text: bytes) -> list[float] | None:
        """Probability of each language by the text alone; None for a text without letters."""
        codes = trigram_codes(text)
        if not len(codes) or not self.languages:
            return None
        logs = self.weights[codes].mean(axis=0) * min(len(codes), TEXT_WEIGHT)
        chances = np.exp(logs - logs.max())
        return (chances / chances.sum()).tolist()


def _count_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
            own = counts.setdefault(language, np.zeros(1 << _CODE_BITS, np.int64))
            own += np.bincount(trigram_codes(text), minlength=len(own))
    for language, own in counts.items():
        codes = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(codes)), pa.array(codes), pa.array(own[codes])], names=["language", "code", "n"]
        )


def fit_text_model(labelled: DataFrame, text: str = "text", language: str = "lang") -> TextModel:
    """Learn trigram weights from a bounded sample of the rows that have a language and a text."""
    short_batches(labelled.sparkSession)
    rows = labelled.select(F.col(language).alias("language"), F.col(text).alias("text")).dropna()
    known = {r[0]: r[1] for r in rows.groupBy("language").count().collect()}
    if not known:
        return TextModel([], np.zeros((1 << _CODE_BITS, 0), np.float32))
    share = F.create_map(*[F.lit(x) for k, n in known.items() for x in (k, min(1.0, TRAIN_PER_LANGUAGE / n))])
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("language")] * 1_000_000)
    counts = sample.mapInArrow(_count_codes, "language string, code long, n long")
    languages = sorted(known)
    table = np.zeros((1 << _CODE_BITS, len(languages)))
    for name, code, n in counts.groupBy("language", "code").agg(F.sum("n")).collect():
        table[code, languages.index(name)] = n
    return TextModel(languages, np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * len(table))).astype(np.float32))


def _sums(n: int) -> Column:
    return F.array(*[F.sum(F.col("by_text")[i]) for i in range(n)])


def identify(
    df: DataFrame,
    model: TextModel,
    key: str,
    text: Column,
    host: Column,
    declared: Column | None = None,
) -> DataFrame:
    """``(key, language, probability, accepted)`` for every row of ``df``.

    ``declared`` is a claimed language such as the markup's.  A text without
    letters (null and empty ones too) has a null language, probability 0 and is
    not accepted; nor is one whose best language stays below LEAST_PROBABILITY.
    Missing hosts and declarations count as one value of their own.
    """
    short_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)
    languages, n = model.languages, len(model.languages)
    kind = "array<double>"

    def by_text(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.evidence(t) for t in utf8(texts)], pa.list_(pa.float64()))

    host = F.coalesce(host, F.lit(""))
    own, _ = store_step(
        df.select(
            F.col(key).alias("key"),
            host.alias("host"),
            F.substring_index(host, ".", -2).alias("domain"),
            F.substring_index(host, ".", -1).alias("suffix"),
            F.coalesce(declared if declared is not None else F.lit(None), F.lit("")).alias("declared"),
            F.arrow_udf(by_text, kind)(text.cast("string")).alias("by_text"),
        ),
        "languages",
    )
    if not n:
        undecided = own.select(F.col("key").alias(key), F.lit(None).cast("string").alias("language"))
        return undecided.withColumns({"probability": F.lit(0.0), "accepted": F.lit(False)})

    # Pages by language at each level of the address, and declarations by language.
    total = F.array(*[F.lit(float(x or 0)) for x in own.select(_sums(n).alias("s")).first()["s"]])
    hosts = own.groupBy("suffix", "domain", "host").agg(_sums(n).alias("at_host"), F.count("by_text").alias("pages"))
    levels = hosts.select("suffix", "domain", "host", F.coalesce("at_host", F.array_repeat(F.lit(0.0), n)).alias("at_host"))
    add = lambda column: F.array(*[F.sum(F.col(column)[i]) for i in range(n)])
    domains = levels.groupBy("suffix", "domain").agg(add("at_host").alias("at_domain"))
    suffixes = domains.groupBy("suffix").agg(add("at_domain").alias("at_suffix"))
    claims = own.groupBy("declared").agg(_sums(n).alias("claims"))

    def smoothed(counts: Column, wider: Column) -> Column:
        known = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
        return F.transform(wider, lambda p, i: (F.coalesce(counts[i], F.lit(0.0)) + SMOOTHING * p) / (known + SMOOTHING))

    uniform = F.array_repeat(F.lit(1.0 / n), n)
    priors = levels.join(domains, ["suffix", "domain"]).join(suffixes, "suffix")
    prior = smoothed(total, uniform)
    for level in ("at_suffix", "at_domain", "at_host"):
        prior = smoothed(F.col(level), prior)
    priors = priors.select("host", prior.alias("prior"))

    fused = own.join(priors, "host").join(claims, "declared")
    chance = lambda p, i: (
        p * F.col("prior")[i] * (F.coalesce(F.col("claims")[i], F.lit(0.0)) + 1) / (total[i] + SMOOTHING)
    )
    fused = fused.withColumn("chances", F.transform("by_text", chance))
    best = F.array_max("chances")
    names = F.array(*[F.lit(x) for x in languages])
    probability = best / F.aggregate("chances", F.lit(0.0), lambda a, b: a + b)
    return fused.select(
        F.col("key").alias(key),
        F.get(names, F.array_position("chances", best).cast("int") - 1).alias("language"),
        F.coalesce(probability, F.lit(0.0)).alias("probability"),
        (F.coalesce(probability, F.lit(0.0)) >= LEAST_PROBABILITY).alias("accepted"),
    )


def page_text(html: Column) -> Column:
    """The visible text of a page: no scripts, styles, tags or character codes."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>", " ")
    return F.regexp_replace(bare, r"<[^>]*>|&#?\w+;", " ")


def declared_language(html: Column) -> Column:
    """The two-letter or longer code of the page's ``lang`` attribute, else empty."""
    return F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every crawled page, from its text, markup and address."""
    model = fit_text_model(read_table(spark, folder, "documents"))
    pages = read_table(spark, folder, "pages")
    html = F.col("html")
    return identify(pages, model, "page_id", page_text(html), host_of(F.col("url")), declared_language(html))


def keep_identified(docs: DataFrame) -> DataFrame:
    """Documents whose language is recognised, from their text and source; rows without an id stay."""
    model = fit_text_model(docs)
    found = identify(docs, model, "doc_id", F.col("text"), F.col("source"))
    rejected, _ = store_step(found.where("not accepted").select("doc_id").distinct(), "rejected")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
