"""Passage removal against a comparison of all windows, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from linkflow.llm import repeated_passages


def expected(rows: list[tuple], window: int) -> dict:
    """Kept words by id, from one pass over all windows in document order."""
    seen, kept = set(), {}
    for doc_id, text in sorted(rows):
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - window + 1):
            passage = tuple(words[i : i + window])
            if passage in seen:
                gone.update(range(i, i + window))
            seen.add(passage)
        kept[doc_id] = (" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone))
    return kept


@pytest.mark.parametrize("window", [1, 2, 5, 20, 47])
def test_equal_windows_share_an_anchor_wherever_they_begin(window):
    size, period, cover = repeated_passages.anchor_places(window)
    for a in range(period):
        for b in range(period):
            shared = [t for t in range(window - size + 1) if (a + t) % period in cover and (b + t) % period in cover]
            assert shared


def test_run_hashes_tell_runs_apart():
    words = np.array([3, 5, 3, 5, 3, 7, 3, 5, 3, 5, 3], dtype=np.uint64)
    for size in range(1, 12):
        hashes = repeated_passages.run_hashes(words, size)
        runs = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        assert len(hashes) == len(runs)
        assert all((hashes[i] == hashes[j]) == (runs[i] == runs[j]) for i in range(len(runs)) for j in range(len(runs)))


@pytest.mark.parametrize(("window", "block_bytes"), [(20, 8 << 20), (20, 3000), (6, 3000), (1, 3000)])
def test_words_left_equal_a_comparison_of_all_windows(spark, monkeypatch, window, block_bytes):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", block_bytes)
    rng = random.Random(window)
    new = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    shared = [new(n) for n in (19, 20, 21, 33, 60, 200)]
    rows = []
    for i in range(120):
        words = []
        for _ in range(rng.randrange(5)):
            words += new(rng.randrange(40)) + rng.choice(shared)[rng.randrange(3) :]
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(words)))
    rows += [(200 + i, rows[7][1]) for i in range(30)] + [(300, "same " * 90), (301, "same " * 40), (302, None), (303, "")]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = repeated_passages.without_repeated_passages(docs, window=window).collect()
    assert {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in found} == expected(rows, window)


def test_odd_rows(spark):
    text = " ".join(f"ä{i}" for i in range(30))
    rows = [(None, text, 1), (4, text, 2), (4, text, 3), (9, text + " end", 4), (None, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    found = repeated_passages.without_repeated_passages(docs).collect()
    assert sorted((str(r["doc_id"]), r["text"], r["n_removed"]) for r in found) == [
        ("4", "", 30),
        ("4", text, 0),
        ("9", "end", 30),
        ("None", "", 0),
        ("None", "", 30),
    ]
    assert repeated_passages.without_repeated_passages(docs.limit(0)).count() == 0
