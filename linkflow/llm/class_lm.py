"""Language-model scores from a class-based bigram model (Brown classes).

Words belong to classes.  A text's probability is the product of how classes
follow each other and how often a class takes on each word.  The classes come from
exchange clustering: words move to the class that makes the corpus most likely.
The commonest words are exchanged one by one to get classes to start from; then
sweeps over the whole vocabulary move every word, until the likelihood settles.

Each word's neighbours are counted once and stored beside it, so a sweep only reads.
The first sweeps go by neighbours among the commonest words, whose classes every task
holds.  A last sweep places every word by all of its neighbours: rarer words send each
other their classes.  How often classes follow each other is counted over all word
pairs.  Only words that no text had take a class from their ending.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm.common import drop_step, short_batches, store_step, utf8
from linkflow.llm.toxicity import held_out
from linkflow.sources.tables import read_table

# Words that every task holds in memory; the counts and classes of all others are joined.
FREQUENT_WORDS = 200_000
# Of these, the ones whose classes every task holds in a sweep, the ones that the first classes are made of, and the number of classes.
NEIGHBOURS = 16_383
CORE_WORDS = 512
CLASSES = 32
SWEEPS = 4
# Sweeps over the vocabulary end when the log-likelihood of a token grows by less.
LEAST_GAIN = 1e-3
ADDED = 0.1  # to every word count
ADDED_CLASS = 0.5  # to every count of one class after another
ENDINGS = 1 << 16
# The end of a text: no word has a blank.  It is a class of its own.
END = b" "
WIDTH = CLASSES + 1


def words_of(text: bytes) -> list[bytes]:
    """Runs of characters other than ASCII blanks, with A-Z lower-cased."""
    return text.lower().split()


@dataclass(frozen=True)
class Classes:
    """Classes of the frequent words and, for words never seen, of endings."""

    words: dict[bytes, int]  # frequent words, commonest first
    of_unit: np.ndarray

    def units(self, words: list[bytes]) -> np.ndarray:
        known, base = self.words.get, len(self.words)
        return np.array([u if (u := known(w)) is not None else base + int.from_bytes(w[-2:]) for w in words], np.int64)


def count_words(texts: DataFrame, at_once: int = 500_000) -> DataFrame:
    """``(word, n)`` of all texts, combined in each task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            columns = [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

        for batch in batches:
            for text in utf8(batch.column(0)):
                counts.update(words_of(text))
                if len(counts) >= at_once:
                    yield flush()
        yield flush()

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int = FREQUENT_WORDS) -> dict[bytes, int]:
    """The commonest words with their counts, as many full ranks of equal counts as fit into ``most``."""
    ranks = counts.groupBy("n").count()
    least, held = None, 0
    for n, words in ranks.orderBy(F.desc("n")).limit(most).collect():
        if held + words > most:
            break
        least, held = n, held + words
    if least is None:
        return {}
    rows = counts.where(F.col("n") >= least).collect()
    return {bytes(r["word"]): r["n"] for r in sorted(rows, key=lambda r: (-r["n"], r["word"]))}


NEIGHBOUR_SCHEMA = "word binary, at long, n long, cells binary, times binary, others binary"


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The numbers between one offset and the next as the bytes of a row."""
    ends = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(values)])


def _unpack(batch: pa.RecordBatch, name: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """``(row, number)`` of all numbers packed into a column."""
    column = batch.column(name)
    _, ends, values = column.buffers()
    ends = np.frombuffer(ends, np.int32)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, int)
    values = np.frombuffer(values or b"", np.uint8)[ends[0] : ends[-1]].view(kind)
    return np.repeat(np.arange(len(batch)), np.diff(ends) // values.itemsize), values.astype(np.int64)


def _neighbours(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, cell, times)`` of all common neighbours of a batch of words."""
    row, times = _unpack(batch, "times", np.int64)
    return row, _unpack(batch, "cells", np.int16)[1], times


def _numbers(words: list[bytes], common: dict[bytes, int]) -> np.ndarray:
    """The number of each word: its own if it is common, else a negative one from a hash of 61 bits."""
    hashed = -1 - (pd.util.hash_array(np.array(words, object), categorize=False) >> 3).astype(np.int64)
    at = np.array([common.get(word, -1) for word in words], np.int64)
    return np.where(at < 0, hashed, at)


def _by_word(words: pa.Array, at: np.ndarray, n: np.ndarray, row: np.ndarray, cell: np.ndarray, times: np.ndarray | None, others: pa.Array) -> pa.RecordBatch:
    """A row for each word with its common neighbours in order, equal ones added up; ``row`` is the word of each."""
    if times is None:
        codes, times = np.unique(row << 16 | cell, return_counts=True)
    else:
        codes, place = np.unique(row << 16 | cell, return_inverse=True)
        times = np.bincount(place, times, len(codes))
    offsets = np.searchsorted(codes >> 16, np.arange(len(words) + 1))
    cells, times = _pack((codes & 0xFFFF).astype(np.int16), offsets), _pack(times.astype(np.int64), offsets)
    columns = {"word": words, "at": pa.array(at, pa.int64()), "n": pa.array(n, pa.int64()), "cells": cells, "times": times, "others": others}
    return pa.RecordBatch.from_pydict(columns)


def _merged_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the rows of each word; they come sorted, so one word at a time is held."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        parts = [*held, batch]
        words, at, n = (pa.concat_arrays([p.column(c) for p in parts]) for c in ("word", "at", "n"))
        row, cell, times = (np.concatenate(x) for x in zip(*map(_neighbours, parts)))
        row[len(row) - len(_neighbours(batch)[0]) :] += len(held)
        beside, others = (np.concatenate(x) for x in zip(*(_unpack(p, "others", np.int64) for p in parts)))
        beside[len(beside) - len(_unpack(batch, "others", np.int64)[0]) :] += len(held)
        new = np.ones(len(words), dtype=bool)
        new[1:] = pc.not_equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)
        word, first = np.cumsum(new) - 1, np.flatnonzero(new)
        total = np.bincount(word, n.to_numpy()).astype(np.int64)
        others = _pack(others, np.searchsorted(word[beside], np.arange(len(first) + 1)))
        merged = _by_word(words.take(pa.array(first)), at.to_numpy()[first], total, word[row], cell, times, others)
        held = [merged.slice(len(merged) - 1)]
        yield merged.slice(0, len(merged) - 1)
    yield from held


def count_neighbours(texts: DataFrame, common: list[bytes], at_once: int = 8_000_000) -> DataFrame:
    """``(word, at, n, cells, times, others)``: all neighbours of every word.

    Common words are numbered from 1, the end around every text is 0, all other words
    have negative numbers; ``at`` is the word's own.  A cell is twice the number of a
    common word that follows, and one more for one that goes before.  ``others`` are the
    same for pairs of two words that are not common, one for each time.  Pairs of a
    common word and another one stand with the other one.
    """
    numbers = {END: 0} | {word: i for i, word in enumerate(common, 1)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: dict[bytes, int] = {END: 0}
        units = [0]

        def flush() -> pa.RecordBatch:
            x, at = np.array(units), _numbers(list(index), numbers)
            a, b = x[:-1], x[1:]
            followed, led = at[b] >= 0, at[a] >= 0
            row = np.concatenate([a[followed], b[led]])
            cell = np.concatenate([2 * at[b[followed]], 2 * at[a[led]] + 1])
            rest = ~led & ~followed
            beside = np.concatenate([a[rest], b[rest]])
            order = np.argsort(beside, kind="stable")
            others = np.concatenate([2 * at[b[rest]], 2 * at[a[rest]] + 1])[order]
            others = _pack(others, np.searchsorted(beside[order], np.arange(len(index) + 1)))
            counted = _by_word(pa.array(list(index), pa.binary()), at, np.bincount(b, minlength=len(index)), row, cell, None, others)
            index.clear()
            index[END] = 0
            units[:] = [0]
            return counted

        for batch in batches:
            for text in utf8(batch.column(0)):
                units.extend([index.setdefault(word, len(index)) for word in words_of(text)])
                units.append(0)
                if len(units) >= at_once:
                    yield flush()
        if len(units) > 1:
            yield flush()

    counted = texts.mapInArrow(count, NEIGHBOUR_SCHEMA).repartition("word").sortWithinPartitions("word")
    return counted.mapInArrow(_merged_words, NEIGHBOUR_SCHEMA)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(follows: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Classes of words from their bigram counts: each word in turn moves to its best class.

    The likelihood is the sum of N log N over class pairs, less that over the
    classes on either side.  Ties go to the lower class; it ends when no word moves.
    """
    n = len(follows)
    of = np.arange(n) % classes
    member = np.eye(classes)[of]
    pairs = member.T @ follows @ member
    for _ in range(sweeps):
        moved = False
        for w in range(n):
            after, before, own = follows[w] @ member, follows[:, w] @ member, follows[w, w]
            old = of[w]
            after[old] -= own
            before[old] -= own
            pairs[old] -= after
            pairs[:, old] -= before
            pairs[old, old] -= own
            # Row c and column c of the pair counts if w joins class c; their crossing counts once.
            rows, columns = pairs + after, pairs + before[:, None]
            gain = (_xlogx(rows) - _xlogx(pairs)).sum(axis=1) + (_xlogx(columns) - _xlogx(pairs)).sum(axis=0)
            cross = pairs.diagonal()
            gain += _xlogx(cross + after + before + own) + _xlogx(cross) - _xlogx(cross + after) - _xlogx(cross + before)
            for margin, more in ((pairs.sum(axis=1), after.sum() + own), (pairs.sum(axis=0), before.sum() + own)):
                gain -= _xlogx(margin + more) - _xlogx(margin)
            new = int(gain.argmax())
            pairs[new] += after
            pairs[:, new] += before
            pairs[new, new] += own
            if new != old:
                of[w], moved = new, True
                member[w] = np.eye(classes)[new]
        if not moved:
            break
    return of


def first_classes(near: DataFrame, core: int, common: int) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the common words, -1 but for the end and the ``core`` commonest, and how those classes follow each other."""

    def among_core(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, cell, times = _neighbours(batch)
            few = (cell <= 2 * core) & (cell % 2 == 0)
            yield pa.RecordBatch.from_pydict({"a": batch.column("at").to_numpy()[row[few]], "b": cell[few] // 2, "n": times[few]})

    follows = np.zeros((core + 1, core + 1))
    for a, b, n in near.where(F.col("at").between(0, core)).mapInArrow(among_core, "a long, b long, n long").collect():
        follows[a, b] = n
    of = np.full(common + 1, -1)
    of[0], of[1 : core + 1] = CLASSES, exchange(follows[1:, 1:])
    member = np.eye(WIDTH)[of[: core + 1]]
    return of, member.T @ follows @ member


def _placed(batch: pa.RecordBatch, of: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(best, now, after, before)`` for every word: its best class, the one it has, and how often each class stands beside it.

    Rarer words always have their best class.  What they heard from each other counts too.
    """
    size, at = len(batch), np.maximum(batch.column("at").to_numpy(), -1)
    row, cell, times = _neighbours(batch)
    # Neighbours without a class fall into a last column, which is left out.
    place = ((cell & 1) * size + row) * (WIDTH + 1) + of[cell >> 1] % (WIDTH + 1)
    if "heard" in batch.schema.names:
        heard = batch.column("heard")
        side, c, n = (part.to_numpy() for part in heard.flatten().flatten())
        place = np.concatenate([place, (side * size + pc.list_parent_indices(heard).to_numpy()) * (WIDTH + 1) + c])
        times = np.concatenate([times, n])
    after, before = np.bincount(place, times, 2 * size * (WIDTH + 1)).reshape(2, size, WIDTH + 1)[:, :, :WIDTH]
    has = (at >= 0) & (of[at] >= 0)
    own = np.zeros((size, WIDTH))
    own[has, of[at[has]]] = 1
    best = best_classes(after, before, own, pairs)
    return best, np.where(has, of[at], best), after, before


def sweep(near: DataFrame, of: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best classes of the common words, and how often the present classes follow each other.

    Word pairs count if one of the two words is common; ``settle`` adds the rest.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((WIDTH, WIDTH))
        for batch in batches:
            best, now, after, before = _placed(batch, of, pairs)
            member, at = np.eye(WIDTH)[now], batch.column("at").to_numpy()
            total += member.T @ after + before[at < 0].T @ member[at < 0]
            yield pa.RecordBatch.from_pydict({"key": -1 - at[at >= 0].astype(np.int64), "n": best[at >= 0].astype(np.int64)})
        yield pa.RecordBatch.from_pydict({"key": np.arange(total.size), "n": total.ravel().astype(np.int64)})

    moved, table = of.copy(), np.zeros(WIDTH * WIDTH)
    for key, n in near.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n")).collect():
        if key < 0:
            moved[-1 - key] = n
        else:
            table[key] = n
    return moved, table.reshape(WIDTH, WIDTH)


def best_classes(after: np.ndarray, before: np.ndarray, own: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The class under which each word's neighbours are most likely, by the counts of all other words."""
    size = pairs.sum(axis=1)
    n = after.sum(axis=1) + before.sum(axis=1)
    fit = before @ np.log(pairs + ADDED_CLASS) + after @ np.log(pairs.T + ADDED_CLASS) - n[:, None] * np.log(size + ADDED_CLASS * WIDTH)
    rows, old = np.nonzero(own)
    without = lambda counts, taken: np.log(np.maximum(counts - taken, 0) + ADDED_CLASS)
    a, b = after[rows], before[rows]
    fit[rows, old] = (b * without(pairs.T[old], b) + a * without(pairs[old], a)).sum(axis=1)
    fit[rows, old] -= n[rows] * np.log(np.maximum(size[old] - a.sum(axis=1), 0) + ADDED_CLASS * WIDTH)
    # Few neighbours say little: the more common a class, the likelier it is in advance.
    best = (fit + np.log(size + 1))[:, :CLASSES].argmax(axis=1)
    best[rows[old == CLASSES]] = CLASSES  # the end of a text stays
    return best


def _likelihood(pairs: np.ndarray) -> float:
    return float(_xlogx(pairs).sum() - _xlogx(pairs.sum(axis=0)).sum() - _xlogx(pairs.sum(axis=1)).sum())


def cluster(near: DataFrame, core: int, common: int) -> tuple[DataFrame, np.ndarray]:
    """``(word, n, class)`` of every word, and how often each class goes before each other one.

    Half of the words move at once, which may lower the likelihood; the best classes are returned.
    """
    of, pairs = sweep(near, *first_classes(near, core, common))
    best = (-np.inf, of, pairs)
    for turn in range(SWEEPS):
        moved, pairs = sweep(near, of, pairs)
        gain = _likelihood(pairs) - best[0]
        if gain > 0:
            best = (_likelihood(pairs), of, pairs)
        if gain < LEAST_GAIN * pairs.sum():
            break
        # Words that would change places together take turns.
        of = np.where(np.arange(len(of)) % 2 == turn % 2, moved, of)
    return settle(near, *best[1:])


def tell_classes(near: DataFrame, of: np.ndarray, pairs: np.ndarray) -> DataFrame:
    """``(at, led, class, n, own)``: how often words of each class follow a word or, where it is ``led``, go before it.

    Common words hear from all their neighbours, other words from those that are not
    common.  ``own`` marks the class that such a word has itself.
    """

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.zeros(2 * len(of) * WIDTH, np.int64)
        for batch in batches:
            now = _placed(batch, of, pairs)[1]
            row, cell, times = _neighbours(batch)
            # A word goes before the one that follows it.
            np.add.at(common, (cell ^ 1) * WIDTH + now[row], times)
            row, cell = _unpack(batch, "others", np.int64)
            yield rows(cell ^ 1, now[row], np.ones(len(row), np.int64))
            row = np.unique(row)
            yield rows(2 * batch.column("at").to_numpy()[row], now[row], np.zeros(len(row), np.int64), own=True)
        told = np.flatnonzero(common)
        yield rows(told // WIDTH, told % WIDTH, common[told])

    def rows(cell: np.ndarray, c: np.ndarray, n: np.ndarray, own: bool = False) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"at": cell >> 1, "led": cell & 1, "class": c, "n": n, "own": np.full(len(n), own)})

    told = near.mapInArrow(tell, "at long, led long, class long, n long, own boolean").groupBy("at", "led", "class")
    return told.agg(F.sum("n").alias("n"), F.max("own").alias("own"))


def class_pairs(before: DataFrame, classes: DataFrame) -> np.ndarray:
    """How often each class goes before each other one, from ``(at, class, n)`` before words and the words' own ``(at, class)``."""
    pairs = before.join(classes.select("at", F.col("class").alias("next")), "at").groupBy("class", "next").agg(F.sum("n"))
    table = np.zeros((WIDTH, WIDTH))
    for c, after, n in pairs.collect():
        table[c, after] = n
    return table


def settle(near: DataFrame, of: np.ndarray, pairs: np.ndarray) -> tuple[DataFrame, np.ndarray]:
    """Places every word by all of its neighbours, first the common words, then the others.

    Returns ``(word, n, class)`` and how often each class goes before each other one, over all word pairs.
    """
    told, told_path = store_step(tell_classes(near, of, pairs), "neighbour-classes")
    common, others = told.where(F.col("at") >= 0).toArrow(), told.where(F.col("at") < 0)
    pairs = pairs + class_pairs(others.where("led = 1 and n > 0").select("at", "class", "n"), others.where("own"))
    beside = np.zeros((2, len(of), WIDTH))
    beside[tuple(common[name].to_numpy() for name in ("led", "at", "class"))] = common["n"].to_numpy()
    of = best_classes(*beside, np.eye(WIDTH)[of], pairs)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of words, and of how often a class goes before a word that is not common or, by its number, before a class."""
        table = np.zeros(WIDTH * WIDTH)

        def rows(at: np.ndarray, n: np.ndarray, c: np.ndarray, word: pa.Array | None = None) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.nulls(len(n), pa.binary()) if word is None else word, "at": at, "n": n, "class": c})

        for batch in batches:
            now, at = _placed(batch, of, pairs)[1], batch.column("at").to_numpy()
            yield rows(at, batch.column("n").to_numpy(), now, batch.column("word"))
            row, cell, times = _neighbours(batch)
            own, other, led = now[row], of[cell >> 1], cell % 2 == 1
            once = ~led | (at[row] < 0)  # two common words have each other as neighbours
            table += np.bincount(np.where(led, other * WIDTH + own, own * WIDTH + other)[once], times[once], len(table))
            row, cell = _unpack(batch, "others", np.int64)
            follows = cell % 2 == 0
            yield rows(cell[follows] >> 1, np.ones(follows.sum(), np.int64), now[row[follows]])
        yield rows(np.arange(len(table)) % WIDTH, table.astype(np.int64), np.arange(len(table)) // WIDTH)

    heard = others.groupBy("at").agg(F.collect_list(F.struct("led", "class", "n")).alias("heard"))
    placed = near.join(heard, "at", "left").mapInArrow(choose, "word binary, at long, n long, class long")
    placed, _ = store_step(placed, "word-classes")
    drop_step(told, told_path)

    words, before = placed.where(F.col("word").isNotNull()), placed.where(F.col("word").isNull())
    table = class_pairs(before.where(F.col("at") < 0).groupBy("at", "class").agg(F.sum("n").alias("n")), words)
    for after, c, n in before.where(F.col("at") >= 0).groupBy("at", "class").agg(F.sum("n")).collect():
        table[c, after] += n
    return words.where(F.col("class") != CLASSES).select("word", "n", F.col("class").cast("int")), table


@dataclass(frozen=True)
class ClassModel:
    """What scoring needs in memory; counts of rarer words stay in a table."""

    classes: Classes
    follow: np.ndarray  # log10 probability of a class after another
    share: np.ndarray  # log10 of each class's smoothed word total
    counts: np.ndarray  # of the frequent words
    tokens: int
    types: int
    texts: int


def learn(texts: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The model of a one-column table of texts, and its table of all words: ``(word, n, class)``."""
    short_batches(texts.sparkSession)
    counts, counts_path = store_step(count_words(texts), "word-counts")
    frequent = frequent_words(counts, FREQUENT_WORDS)
    drop_step(counts, counts_path)
    common = [*frequent][:NEIGHBOURS]
    near, near_path = store_step(count_neighbours(texts, common), "word-neighbours")
    words, table = cluster(near, min(CORE_WORDS, len(common)), len(common))
    drop_step(near, near_path)
    follow = (table + ADDED_CLASS) / (table.sum(axis=1, keepdims=True) + ADDED_CLASS * WIDTH)

    share, tokens, types = np.full(CLASSES, ADDED), 0, 0
    for c, n, own in words.groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        share[c] = n + ADDED * (own + 1)
        tokens, types = tokens + n, types + own
    index = {word: i for i, word in enumerate(frequent)}
    of_unit = np.full(len(index) + ENDINGS, int(share.argmax()))
    least = min(frequent.values(), default=None)
    for word, c in words.where(F.col("n") >= F.lit(least)).select("word", "class").collect():
        of_unit[index[bytes(word)]] = c
    # A word never seen is taken for one like most words with its ending.
    endings = words.groupBy(F.expr("substring(word, -2, 2)").alias("ending"), "class").count()
    endings = endings.groupBy("ending").agg(F.max_by("class", F.struct("count", "class")))
    for ending, c in endings.collect():
        of_unit[len(index) + int.from_bytes(ending)] = c
    n_texts = texts.count()
    model = ClassModel(
        Classes(index, of_unit), np.log10(follow), np.log10(share), np.array([*frequent.values()], np.int64),
        tokens + n_texts, types + (n_texts > 0), n_texts,
    )
    return model, words


def score_texts(df: DataFrame, model: ClassModel, counts: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``key``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row.

    Scores are log10 probabilities of the whole text and its end: ``base_score``
    by word counts alone, ``score`` by the class model.  Null texts count as empty.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    total = float(np.log10(model.tokens + ADDED * (model.types + 1)))
    fields = "n_tokens long, n_known long, sure double, classes binary, rare array<struct<at int, word binary>>"

    def read(texts: pa.Array) -> pa.Array:
        own = shared.value
        logs, frequent = np.log10(own.counts + ADDED), len(own.counts)
        rows = []
        for content in utf8(texts):
            words = words_of(content)
            units = own.classes.units(words)
            common = units < frequent
            rows.append(
                {
                    "n_tokens": len(words) + 1,
                    "n_known": int(common.sum()) + (own.texts > 0),
                    "sure": float(logs[units[common]].sum()),
                    "classes": own.classes.of_unit[units].astype(np.uint8).tobytes(),
                    "rare": [{"at": i, "word": words[i]} for i in np.flatnonzero(~common).tolist()],
                }
            )
        rare = pa.list_(pa.struct([("at", pa.int32()), ("word", pa.binary())]))
        kinds = [("n_tokens", pa.int64()), ("n_known", pa.int64()), ("sure", pa.float64()), ("classes", pa.binary())]
        return pa.array(rows, pa.struct([*kinds, ("rare", rare)]))

    def path(classes: pa.Array, seen: pa.Array) -> pa.Array:
        own, scores = shared.value, []
        for held, found in zip(classes.to_pylist(), seen):
            of = np.concatenate([[CLASSES], np.frombuffer(held, np.uint8), [CLASSES]]).astype(np.int64)
            if found.is_valid and len(found.values):
                at, c = (part.to_numpy() for part in found.values.flatten())
                of[at + 1] = c
            scores.append(float(own.follow[of[:-1], of[1:]].sum() - own.share[of[1:-1]].sum()))
        return pa.array(scores, pa.float64())

    scored = df.select(F.col(key).alias("key"), F.arrow_udf(read, fields)(F.col(text).cast("string")).alias("s"))
    scored, _ = store_step(scored.select(F.monotonically_increasing_id().alias("row"), "key", "s.*"), "scores")
    # Rarer words bring their own class; both scores take the logarithm of their count.
    rare = scored.select("row", F.inline("rare")).join(counts, "word", "left")
    n = F.coalesce("n", F.lit(0))
    seen = F.collect_list(F.when(F.col("class").isNotNull(), F.struct("at", "class")))
    rare = rare.groupBy("row").agg(F.sum(F.log10(n + ADDED)).alias("logs"), F.count("n").alias("known"), seen.alias("seen"))
    logs = F.col("sure") + F.coalesce("logs", F.lit(0.0))
    ended = float(np.log10(model.texts + ADDED))
    return scored.join(rare, "row", "left").select(
        F.col("key").alias(key),
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (logs + ended - total * F.col("n_tokens")).alias("base_score"),
        (logs + F.arrow_udf(path, "double")("classes", "seen")).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of nine tenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model, counts = learn(docs.where(~held_out(parts=10)).select("text"))
    return score_texts(docs, model, counts, "doc_id").select(
        "doc_id",
        held_out(parts=10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
