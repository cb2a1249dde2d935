"""Benchmark decontamination with a suffix automaton of the test items.

The automaton holds every run of words of every item.  A document's words are
streamed through it; at each word the automaton knows the longest run of words
ending there that also occurs in an item.  Once that length reaches a window
(ten words, or a whole shorter item), the words of the window are hit.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm.common import short_batches, spare_name, store_step, utf8
from linkflow.sources.tables import read_table

WINDOW_WORDS = 10
# A document that is benchmark text to more than this share goes as a whole.
MOST_COVERED = 0.5
# Words of test items in one automaton; more items go into further ones, used one after the other.
BLOCK_WORDS = 1_000_000

# Words are runs of digits, ASCII letters (A-Z lower-cased) and non-ASCII characters.
_WORD_BYTES = bytes(
    b if chr(b).isalnum() or b >= 0x80 else 0x20 for b in (ord(chr(b).lower()) if b < 0x80 else b for b in range(256))
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class ItemAutomaton:
    """Suffix automaton over the word sequences of (item id, text) pairs."""

    def __init__(self, items: Iterable[tuple[str, bytes]], window: int = WINDOW_WORDS):
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.windows: dict[int, dict[int, set[str]]] = {}  # by state: window length -> items
        numbered = []
        for item, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(text)]
            if words:
                numbered.append((item, words))
                last = 0
                for word in words:
                    last = self._extend(last, word)
        self.shortest = min([window, *(len(words) for _, words in numbered)])
        for item, words in numbered:
            size = min(window, len(words))
            for state, length in self._walk(words):
                if length >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    self.windows.setdefault(state, {}).setdefault(size, set()).add(item)
        self._seen: dict[tuple[int, int], tuple[int, frozenset[str]]] = {}

    def _state(self, length: int, link: int, arcs: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(arcs)
        return len(self.length) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of exactly ``state``'s longest run plus ``word``, split off if need be."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _walk(self, words: Iterable[int]) -> Iterable[tuple[int, int]]:
        """After each word, the state and length of the longest run that ends there."""
        state = length = 0
        arcs, link, longest = self.next, self.link, self.length
        for word in words:
            to = arcs[state].get(word)
            while to is None and state:
                state = link[state]
                length = longest[state]
                to = arcs[state].get(word)
            state, length = (to, length + 1) if to is not None else (0, 0)
            yield state, length

    def _found(self, state: int, length: int) -> tuple[int, frozenset[str]]:
        """The longest window that ends with this run, and the items of all such windows."""
        key = (state, length)
        if key not in self._seen:
            size, items = 0, set()
            while state > 0:
                for n, those in self.windows.get(state, {}).items():
                    if n <= length:
                        size = max(size, n)
                        items |= those
                state = self.link[state]
            self._seen[key] = size, frozenset(items)
        return self._seen[key]

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Hit spans of word positions (first, last), apart from each other, and the items met."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        if not self.vocabulary or len(words) < self.shortest:
            return spans, items
        known = self.vocabulary.get
        ids = np.array([known(w, -1) for w in words])
        # An unknown word ends every run, so only long enough stretches of known words matter.
        edges = np.flatnonzero(np.diff(np.concatenate([[False], ids >= 0, [False]]))).reshape(-1, 2)
        for begin, end in edges[edges[:, 1] - edges[:, 0] >= self.shortest].tolist():
            for at, (state, length) in enumerate(self._walk(ids[begin:end].tolist()), begin):
                if length >= self.shortest:
                    size, found = self._found(state, length)
                    if size:
                        items |= found
                        spans.append((at - size + 1, at))
        return merge_spans(spans), items


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions as spans in order that neither overlap nor touch."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = merged[-1][0], max(last, merged[-1][1])
        else:
            merged.append((first, last))
    return merged


def item_blocks(items: DataFrame, item_id: str, text: str) -> Iterable[list[tuple[str, bytes]]]:
    """The test items in blocks of bounded size; null texts are left out."""
    block, size = [], 0
    for item, content in items.select(F.col(item_id).cast("string"), text).dropna().toLocalIterator():
        block.append((item, content.encode()))
        size += len(words_of(block[-1][1]))
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


# ``clean`` is the text without its spans, null if there are none.
FOUND = "n_words long, spans array<struct<first:long,last:long>>, items array<string>, clean string"


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Add ``n_words``, ``spans`` (hit word positions), ``items`` (ids as text) and ``clean`` to every row.

    ``clean`` is the text with its spans cut out, null where nothing is hit.

    A null or empty text has no words and no hits, and so has every text if there
    are no items.  Items with a null id or text are left out; repeated ones count
    once.  Columns of these names are replaced.
    """
    spark = docs.sparkSession
    short_batches(spark)
    found = spare_name(docs, "found")
    empty = F.from_json(F.lit('{"n_words": 0, "spans": [], "items": []}'), FOUND)
    result = docs.withColumn(found, empty)
    for number, block in enumerate(list(item_blocks(items, item_id, "text")) or [[]]):
        if number:  # one automaton at a time in memory
            result, _ = store_step(result, "decontamination")
        shared = spark.sparkContext.broadcast(block)
        result = result.withColumn(found, _scan_with(shared)(F.col(text).cast("string"), found))
    return result.withColumns({c: F.col(found)[c] for c in ("n_words", "spans", "items", "clean")}).drop(found)


def _scan_with(shared):
    """A function that adds one block's hits to those found before."""
    made: dict[str, ItemAutomaton] = {}

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        if "automaton" not in made:
            made["automaton"] = ItemAutomaton(shared.value)
        rows = []
        for content, old in zip(utf8(texts), before.to_pylist()):
            words = words_of(content)
            spans, items = made["automaton"].scan(words)
            spans = merge_spans([*((s["first"], s["last"]) for s in old["spans"]), *spans])
            rows.append(
                {
                    "n_words": len(words),
                    "spans": [{"first": a, "last": b} for a, b in spans],
                    "items": sorted(items.union(old["items"])),
                    "clean": cut_words(content, spans).decode() if spans else None,
                }
            )
        return pa.array(rows, before.type)

    return scan


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words of the spans and what stands between them."""
    plain, at, ends = text.translate(_WORD_BYTES), 0, []
    for word in plain.split():
        at = plain.index(word, at)
        ends.append((at, at + len(word)))
        at += len(word)
    kept, at = [], 0
    for first, last in spans:
        kept.append(text[at : ends[first][0]])
        at = ends[last][1]
    return b"".join([*kept, text[at:]])


def remove_benchmark_text(
    docs: DataFrame, items: DataFrame, text: str = "text", most_covered: float = MOST_COVERED
) -> DataFrame:
    """Documents without benchmark passages, with the same columns.

    Hit spans are cut out of the text.  A document that is hit in more than
    ``most_covered`` of its words is removed.  All other rows stay as they are.
    """
    columns = docs.columns
    inner = docs.select(F.struct("*").alias("doc"), F.col(text).alias("text"))
    found = find_items(inner, items)
    hit = F.size("spans") > 0
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    kept = found.where(~hit | (n_hit <= F.col("n_words") * most_covered))
    return kept.withColumn("text", F.coalesce("clean", "text")).select(
        *[F.col("text").alias(c) if c == text else F.col("doc")[c].alias(c) for c in columns]
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the words and items of the benchmark that it repeats."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_items(docs, read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
