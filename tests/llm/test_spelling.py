"""Spelling variants against a comparison of all pairs of words, made up for the test."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from linkflow.llm import spelling


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point makes ``b`` of ``a``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(n: dict[str, int]) -> dict[str, tuple]:
    found = {}
    for word in n:
        near = [v for v in n if one_edit(word, v)]
        best = min(near, key=lambda v: (-n[v], v), default=None)
        found[word] = (n[word], len(near), best if best and n[best] >= 2 * n[word] else None)
    rows = {}
    for word, (count, near, form) in found.items():
        root = word
        while found[root][2]:
            root = found[root][2]
        rows[word] = (count, near, form, form and n[form], root)
    return rows


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("abcdeé", k=rng.randint(5, 9))) for _ in range(60)} | {"aaaaa", "aaaaaa", "aaaaaaa", "ÿ" * 300, "ÿ" * 299}
    for word in sorted(words):
        for _ in range(4):
            at = rng.randrange(len(word))
            words.add(word[:at] + rng.choice(["", "b", "zz"]) + word[at + rng.randint(0, 1) :])
    n = {w: rng.choice([1, 2, 3, 4, 7, 15, 31, 63]) for w in words}
    rows = [(w, "x") for w, k in n.items() for _ in range(k)] + [(None, "x"), ("", "x")] * 5
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n string").repartition(7)).collect()
    want = expected({w: k for w, k in n.items() if k >= 3 and len(w) >= 5})
    assert {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in found} == want
    assert any(form and root != form for _, _, form, _, root in want.values())


def test_words_of_documents(spark):
    texts = ["The Quick-brown  FOX's ÉTÉ naïve £x", None, "", "12 3", "word " * 400, "Über×ab÷c"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "some words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = spelling.document_words(docs).select("doc_id", spelling.with_missing_letter(F.col("word"), F.col("doc_id")))
    want = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            draw = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            at = draw % len(word)
            want[doc_id, word if draw % 97 else word[:at] + word[at + 1 :]] += 1
    assert Counter(map(tuple, found.collect())) == want


def test_missing_letters_are_drawn_from_document_and_word(spark):
    words = [f"{a}{b}cdé" for a in "abcdefghij" for b in "klmnopqrst"]
    df = spark.createDataFrame([(7, w) for w in words], "doc_id long, word string")
    found = {w: v for w, v in df.select("word", spelling.with_missing_letter(F.col("word"), F.col("doc_id"))).collect() if w != v}
    draws = {w: zlib.crc32(f"7:{w}".encode()) for w in words}
    assert found == {w: w[: d % 5] + w[d % 5 + 1 :] for w, d in draws.items() if d % 97 == 0} and found


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
