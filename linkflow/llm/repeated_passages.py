"""Removes passages that stand in an earlier document, found at the anchors of a difference cover.

A difference cover of a period is a set of places such that every difference of two
places, modulo the period, occurs in it.  Words are numbered within their document and
short runs of words are hashed only where that number falls on the cover.  Two equal
passages, wherever they begin, then have an anchor at the same distance from their
beginnings, so every repeated window holds an anchor that occurs twice.  Only windows
around such anchors are extended to their full length and compared.

Documents travel in compressed blocks.  A block sends each hash once, however often it
holds it, and gets one bit back for it, so that a passage in very many documents costs no
more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm.common import short_batches, store_step, utf8
from linkflow.sources.tables import read_table

WINDOW_WORDS = 20
# Difference covers by period.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 31: (0, 1, 3, 8, 12, 18)}

# UTF-8 bytes of text in a block; a longer document is a block of its own.
BLOCK_BYTES = 8 << 20
# Hashes are dealt over one task for so many bytes of text.
TASK_BYTES = 16 << 20
LEAST_TASKS = 64

NO_ID = np.iinfo(np.int64).max
BLOCK = pa.schema([("doc_id", pa.int64()), ("text", pa.large_binary())])


def anchor_places(window: int) -> tuple[int, int, tuple[int, ...]]:
    """``(anchor words, period, cover)``: every pair of equal windows shares an aligned anchor."""
    period = max(p for p in COVERS if p == 1 or 3 * p <= 2 * window)
    return window - period + 1, period, COVERS[period]


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of two neighbouring runs of words as the hash of both together."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(29))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` words from each place on, built from runs of doubling length."""
    found, done, run, length = None, 0, words, 1
    while True:
        if size & length:
            found = run if found is None else _join(found[: max(0, len(run) - done)], run[done:])
            done += length
        if done == size:
            return found[: max(0, len(words) - size + 1)]
        run = _join(run[:-length], run[length:])
        length *= 2


class Texts:
    """The documents of one block in their order, with their words numbered and hashed."""

    def __init__(self, packed: bytes, window: int):
        rows = pa.ipc.open_stream(packed).read_all()
        texts = rows["text"].to_pylist()
        ids = rows["doc_id"].fill_null(NO_ID).to_numpy()
        ties = np.array([xxhash.xxh64_intdigest(t) >> 1 for t in texts], dtype=np.int64)
        order = np.lexsort((ties, ids))
        self.window, self.nulls = window, np.array(rows["doc_id"].is_null())[order]
        self.ids, self.ties = ids[order], ties[order]
        split = [texts[i].split() for i in order]
        self.words = [w for words in split for w in words]
        lengths = np.array([len(words) for words in split], dtype=np.int64)
        self.begin = np.concatenate([[0], np.cumsum(lengths)])
        self.doc = np.repeat(np.arange(len(split)), lengths)
        digests = b"".join(map(xxhash.xxh3_128_digest, self.words))
        self.low, self.high = np.frombuffer(digests, dtype="<u8").reshape(-1, 2).T.copy()

    def inside(self, size: int) -> np.ndarray:
        """Places from which ``size`` words stay in one document."""
        last = max(0, len(self.words) - size + 1)
        return self.doc[:last] == self.doc[size - 1 :][:last]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """``(places, hashes)`` of the runs of words on the cover, of documents with a whole window."""
        size, period, cover = anchor_places(self.window)
        long = np.diff(self.begin) >= self.window
        places = np.flatnonzero(self.inside(size))
        places = places[long[self.doc[places]] & np.isin((places - self.begin[self.doc[places]]) % period, cover)]
        return places, run_hashes(self.low, size)[places]

    def windows(self, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(places, low, high)``: windows that hold one of the ``repeated`` anchors, with 128-bit hashes."""
        size, _, _ = anchor_places(self.window)
        found = np.zeros(len(self.words) + 1, dtype=np.int64)
        found[repeated + 1] = 1
        found = np.cumsum(found)
        whole = np.flatnonzero(self.inside(self.window))
        places = whole[found[whole + self.window - size + 1] > found[whole]]
        return places, *(run_hashes(half, self.window)[places] for half in (self.low, self.high))


def _dealt(hashes: np.ndarray, tasks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(order, tasks, offsets)``: the hashes grouped by the task that compares them."""
    task = (hashes % np.uint64(tasks)).astype(np.int64)
    order = np.argsort(task, kind="stable")
    used, first = np.unique(task[order], return_index=True)
    return order, used, np.append(first, len(hashes)).astype(np.int32)


def _answers(bits: list[dict] | None, hashes: np.ndarray, tasks: int) -> np.ndarray:
    """The bits that came back for ``hashes``, in their order."""
    order, _, offsets = _dealt(hashes, tasks)
    found = np.zeros(len(hashes), dtype=bool)
    if bits:
        parts = [np.unpackbits(np.frombuffer(b["bits"], np.uint8), count=n) for b, n in zip(bits, np.diff(offsets))]
        found[order] = np.concatenate(parts)
    return found


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents in blocks of bounded size, each a compressed table."""
    number, held, size = TaskContext.get().partitionId() << 32, [], 0

    def packed() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, BLOCK, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            for batch in held:
                out.write_batch(batch)
        return pa.RecordBatch.from_pydict({"block": [number], "size": [size], "docs": [sink.getvalue().to_pybytes()]})

    for batch in batches:
        texts = utf8(batch.column(1))
        edges = np.cumsum([len(t) for t in texts]) // BLOCK_BYTES
        for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(edges)) + 1):
            rows = [texts[i] for i in part]
            more = sum(map(len, rows))
            if held and size + more > BLOCK_BYTES:
                yield packed()
                number, held, size = number + 1, [], 0
            if len(part):
                held.append(pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(part)), pa.array(rows, pa.large_binary())], schema=BLOCK))
                size += more
    if held:
        yield packed()


def _rows(block: int, tasks: np.ndarray, offsets: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
    lists = {k: pa.ListArray.from_arrays(offsets, pa.array(v.astype(np.int64, copy=False))) for k, v in values.items()}
    return pa.RecordBatch.from_pydict({"block": pa.array(np.full(len(tasks), block)), "task": pa.array(tasks), **lists})


def _as_bits(table: pa.Table, found: np.ndarray) -> pa.RecordBatch:
    """``found``, one flag for each sent hash, as bits for each sender."""
    ends = np.cumsum(table["low"].combine_chunks().value_lengths().to_numpy())
    bits = [np.packbits(part).tobytes() for part in np.split(found, ends[:-1])]
    return pa.RecordBatch.from_arrays([*(table[c].combine_chunks() for c in ("block", "task")), pa.array(bits, pa.binary())], names=["block", "task", "bits"])


def _values(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy()


def _in_other_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which of the hashes of one task came from several blocks."""
    if held := list(batches):
        table = pa.Table.from_batches(held)
        _, place, count = np.unique(_values(table, "low"), return_inverse=True, return_counts=True)
        yield _as_bits(table, count[place] > 1)


def _in_earlier_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which of the windows of one task another block has in an earlier document."""
    if held := list(batches):
        table = pa.Table.from_batches(held)
        low, high, ids, ties = (_values(table, c) for c in ("low", "high", "doc_id", "tie"))
        block = np.repeat(table["block"].to_numpy(), table["low"].combine_chunks().value_lengths().to_numpy())
        order = np.lexsort((block, ties, ids, high, low))
        again = np.zeros(len(order), dtype=bool)
        again[order[1:]] = (np.diff(low[order]) == 0) & (np.diff(high[order]) == 0)
        yield _as_bits(table, again)


def _repeated_anchors(texts: Texts, bits: list[dict] | None, tasks: int) -> np.ndarray:
    """Places of the anchors that occur more than once, here or with another block."""
    places, hashes = texts.anchors()
    values, place, count = np.unique(hashes, return_inverse=True, return_counts=True)
    return places[((count > 1) | _answers(bits, values, tasks))[place]]


def _candidates(texts: Texts, bits: list[dict] | None, tasks: int):
    """``(places, first, place)``: windows worth comparing, where each different one first stands, and which it is."""
    places, low, high = texts.windows(_repeated_anchors(texts, bits, tasks))
    order = np.lexsort((places, high, low))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(low[order]) != 0) | (np.diff(high[order]) != 0)
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.cumsum(new) - 1
    return places, order[new], place, low, high


def _kept(texts: Texts, anchors: list[dict] | None, windows: list[dict] | None, tasks: int) -> pa.RecordBatch:
    """The documents of a block without the words of repeated windows."""
    places, first, place, low, _ = _candidates(texts, anchors, tasks)
    again = _answers(windows, low[first], tasks)[place]
    again |= np.arange(len(places)) != first[place]
    covered = np.zeros(len(texts.words) + 1, dtype=np.int64)
    np.add.at(covered, places[again], 1)
    np.add.at(covered, places[again] + texts.window, -1)
    stays = np.cumsum(covered[:-1]) == 0
    left = np.concatenate([[0], np.cumsum(stays)])[texts.begin]
    words = [texts.words[i] for i in np.flatnonzero(stays)]
    total = np.diff(texts.begin)
    return pa.RecordBatch.from_pydict(
        {
            "doc_id": pa.array(texts.ids, mask=texts.nulls),
            "text": pa.array([b" ".join(words[a:b]) for a, b in zip(left, left[1:])], pa.binary()),
            "n_words": total,
            "n_removed": total - np.diff(left),
        }
    )


def without_repeated_passages(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """``(doc_id, text, n_words, n_removed)`` for every row: its words that no repeated window covers.

    A window is ``window`` consecutive words of one document.  It is repeated if the
    same words also begin earlier: in a document with a smaller id, or further up in the
    same one.  Windows are judged on the given texts, not on what is left of them.
    Words are kept as they are and joined by one space.  Null and empty texts have no
    words.  Rows without an id come after all others; rows that share an id count as
    documents of their own, ordered by a hash of their text, so of equal rows one keeps
    its words.  Other columns are ignored.
    """
    spark = docs.sparkSession
    short_batches(spark)
    own = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    blocks, _ = store_step(own.mapInArrow(_pack, "block long, size long, docs binary"), "text-blocks")
    tasks = max(LEAST_TASKS, (blocks.agg(F.sum("size")).first()[0] or 0) // TASK_BYTES)

    def send_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                values = np.unique(Texts(row["docs"], window).anchors()[1])
                order, used, offsets = _dealt(values, tasks)
                yield _rows(row["block"], used, offsets, low=values[order])

    def send_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                texts = Texts(row["docs"], window)
                places, first, _, low, high = _candidates(texts, row["anchors"], tasks)
                order, used, offsets = _dealt(low[first], tasks)
                sent = first[order]
                doc = texts.doc[places[sent]]
                yield _rows(row["block"], used, offsets, low=low[sent], high=high[sent], doc_id=texts.ids[doc], tie=texts.ties[doc])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield _kept(Texts(row["docs"], window), row["anchors"], row["windows"], tasks)

    def answered(sent: DataFrame, compare, name: str) -> DataFrame:
        """One row for each block with the bits that all tasks send back to it."""
        bits = sent.repartitionById(tasks, F.col("task").cast("int")).mapInArrow(compare, "block long, task long, bits binary")
        stored, _ = store_step(bits, name)
        return stored.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("task", "bits"))).alias(name))

    anchors = blocks.mapInArrow(send_anchors, "block long, task long, low array<long>")
    blocks = blocks.join(answered(anchors, _in_other_blocks, "anchors"), "block", "left")
    windows = blocks.mapInArrow(send_windows, "block long, task long, low array<long>, high array<long>, doc_id array<long>, tie array<long>")
    blocks = blocks.join(answered(windows, _in_earlier_documents, "windows"), "block", "left")
    kept = blocks.mapInArrow(keep, "doc_id long, text binary, n_words long, n_removed long")
    return kept.select(F.col("doc_id").alias(doc_id), F.col("text").cast("string").alias(text), "n_words", "n_removed")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words every document loses to passages of earlier ones, and a digest of what it keeps."""
    kept = without_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))
