"""Groups spelling variants of the words of a corpus by PartEnum signatures.

A word's letters, counted with their repeats, form a set: the first "e", the second "e"
and so on.  One inserted or deleted letter changes that set in one place, a replaced one
in two.  The places are split into four partitions.  Two sets that differ in at most two
places agree on two whole partitions at least, so words are joined on every pair of
partitions.  One edit also leaves the first two or the last two letters of a word of five
as they are, which the join key takes in.  Every candidate is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm.common import store_step
from linkflow.sources.tables import read_table

LEAST_LETTERS = 5
LEAST_COUNT = 3
# A variant belongs to a near word that is at least so many times as frequent.
TIMES_MORE = 2
# One in so many word occurrences is taken with a letter missing.
TYPO_EVERY = 97
PARTITIONS = 4
PAIRS = list(combinations(range(PARTITIONS), 2))

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_missing_letter(word: Column, doc_id: Column) -> Column:
    """The word, without one of its letters in every 97th pair of document and word."""
    draw = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), word).cast("binary"))
    at = (draw % F.char_length(word)).cast("int")
    return F.when(draw % TYPO_EVERY == 0, F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.char_length(word)))).otherwise(word)


def document_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, word)``: every run of letters of every text, A-Z lower-cased."""
    runs = F.regexp_extract_all(F.translate(F.col(text), UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(runs).alias("word"))


def signatures(word: str) -> tuple[int, list[int]]:
    """``(bits, keys)``: the letter set folded into 64 bits, and the join keys of the word.

    Folded sets differ in no more bits than the sets in places.
    """
    bits, parts, seen = 0, [0] * PARTITIONS, {}
    for letter in word:
        seen[letter] = seen.get(letter, 0) + 1
        place = xxhash.xxh64_intdigest(f"{letter}{seen[letter]}")
        bits ^= 1 << (place & 63)
        parts[(place >> 6) % PARTITIONS] ^= place
    ends = [f"^{word[:2]}", f"{word[-2:]}$"]
    return bits, [xxhash.xxh64_intdigest(f"{a},{b},{parts[a]},{parts[b]},{end}") for a, b in PAIRS for end in ends]


def _with_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [signatures(w) for w in batch.column(0).to_pylist()]
        bits = np.array([b for b, _ in found], dtype=np.uint64).view(np.int64)
        keys = np.array([k for _, k in found], dtype=np.uint64).view(np.int64)
        rows = np.repeat(np.arange(len(found)), keys.shape[1] if len(found) else 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.ravel()), batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)), pa.array(bits[rows])],
            names=["key", "word", "n", "bits"],
        )


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)``: both directions of all pairs of distinct words one edit apart.

    ``words`` has ``word``, of five letters at least, and its count ``n``.  An edit
    inserts, deletes or replaces one code point.
    """
    keyed = words.select("word", "n").mapInArrow(_with_signatures, "key long, word string, n long, bits long")
    keyed, _ = store_step(keyed, "word-signatures")
    a, b = keyed.alias("a"), keyed.alias("b")
    near = (
        (F.col("a.key") == F.col("b.key"))
        & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= 2)
        & (F.col("a.word") < F.col("b.word"))
        & (F.levenshtein("a.word", "b.word", 1) == 1)
    )
    pairs = a.join(b, near).select("a.word", "a.n", F.col("b.word").alias("near"), F.col("b.n").alias("near_n")).distinct()
    pairs, _ = store_step(pairs, "near-words")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``, the last word reached from ``word`` over ``form`` (null: itself).

    Every pass doubles the number of forms that are followed.  Frequencies at
    least double from form to form, so there are few passes.
    """
    step = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = step.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = step.join(ahead, "root", "left")
        step, _ = store_step(joined.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if step.where("moved").isEmpty():
            break
        step = step.drop("moved")
    return forms.join(step.select("word", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(words: DataFrame, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n, n_near, form, form_n, root)`` for every frequent word of five letters or more.

    ``words`` holds one row for each occurrence in its column ``word``; null words are
    left out, other columns ignored.  ``n_near`` counts the words one edit apart.
    ``form`` is the most frequent of them (ties: smallest in code-point order) if it is
    at least twice as frequent as the word, else null.  ``root`` is where following
    forms ends.
    """
    counted = words.where(F.char_length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
    counted, _ = store_step(counted.where(F.col("n") >= least_count), "word-counts")
    # The largest count and, among equals, the smallest word: the smallest of (-count, word).
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best)
    joined = counted.join(near, "word", "left")
    follows = -F.col("best.less") >= TIMES_MORE * F.col("n")
    forms = joined.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(follows, F.col("best.near")).alias("form"),
        F.when(follows, -F.col("best.less")).alias("form_n"),
    )
    forms, _ = store_step(forms, "word-forms")
    return with_roots(forms)


def document_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among all words of all documents, a known share of them misspelt on purpose."""
    words = document_words(read_table(spark, folder, "documents"))
    return spelling_variants(words.select(with_missing_letter(F.col("word"), F.col("doc_id")).alias("word")))
