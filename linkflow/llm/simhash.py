"""Near-duplicate texts by SimHash fingerprints and the pigeonring filter.

A text's fingerprint has a bit set when more than half of its word shingles'
hashes have it.  Two texts are linked when their fingerprints differ in at most
``max_bits`` bits.  Candidates come from the pigeonring principle: split the 64
bits into a ring of ``max_bits + 1`` segments; if two fingerprints are within the
distance, then from some segment on *every* run of ``l`` consecutive segments
differs in at most ``l - 1`` bits.  So the first segment of such a chain is equal
(it is the shuffle key) and the next ones stay within their growing budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm.common import short_batches, spare_name, store_step, utf8
from linkflow.llm.components import connected_components, join_labels
from linkflow.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

# A key's fingerprints are compared in one task up to this many; above it, in pairs of blocks.
BLOCK_ROWS = 1_000_000
# Candidate pairs held in memory at a time.
PAIRS_AT_ONCE = 1_000_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles (A-Z lower-cased, split at blanks)."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in shingles], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint`` (the 64 bits as a signed long); null and blank texts get zero."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        prints = np.array([fingerprint(t, shingle_words) for t in utf8(texts)], dtype=np.uint64)
        return pa.array(prints.view(np.int64))

    return docs.withColumn("fingerprint", of(F.col(text).cast("string")))


def _segments(parts: int) -> list[tuple[int, int]]:
    """(shift, width) of each ring segment; widths differ by one at most."""
    edges = [64 * i // parts for i in range(parts + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _segment(prints: np.ndarray, shift: int, width: int) -> np.ndarray:
    return (prints >> np.uint64(shift)) & np.uint64((1 << width) - 1)


def _pairs(first: np.ndarray, start: np.ndarray, stop: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs (first[i], start[i]..stop[i]-1), a bounded number at a time."""
    many = stop > start
    first, start, n = first[many], start[many], (stop - start)[many]
    done = 0
    total = np.concatenate([[0], np.cumsum(n)])
    while done < total[-1]:
        upto = min(done + PAIRS_AT_ONCE, int(total[-1]))
        at = np.arange(done, upto)
        row = np.searchsorted(total, at, side="right") - 1
        yield first[row], start[row] + at - total[row]
        done = upto


def link_within(keys: np.ndarray, origin: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Group labels of fingerprints linked inside their key.

    ``keys`` identifies the equal first segment (and, for a key in blocks, the
    pair of blocks); ``origin`` is the ring position of that segment.  The chain's
    second segment, which may differ in one bit, is looked up by binary search;
    longer chains and the full distance are then checked on the candidates.
    """
    ring = _segments(max_bits + 1)
    labels = np.arange(len(prints))
    for begin in np.unique(origin):
        rows = np.flatnonzero(origin == begin)
        chain = [ring[(begin + i) % len(ring)] for i in range(len(ring))]
        shift, width = chain[1] if len(chain) > 1 else (0, 0)
        _, dense = np.unique(keys[rows], return_inverse=True)
        probe = (dense.astype(np.uint64) << np.uint64(width)) | _segment(prints[rows], shift, width)
        order = np.argsort(probe, kind="stable")
        rows, probe = rows[order], probe[order]
        for flip in [0, *(1 << bit for bit in range(width))]:
            wanted = probe ^ np.uint64(flip)
            stop = np.searchsorted(probe, wanted, side="right")
            # Each pair once: from its later row, or from the row whose flipped bit is set.
            start = np.arange(len(rows)) + 1 if flip == 0 else np.searchsorted(probe, wanted)
            if flip:
                stop = np.where(wanted < probe, stop, start)
            for i, j in _pairs(np.arange(len(rows)), start, stop):
                a, b = rows[i], rows[j]
                differ = prints[a] ^ prints[b]
                near = np.bitwise_count(differ) <= max_bits
                run = np.zeros(len(a), dtype=np.int64)
                for budget, part in enumerate(chain):
                    run += np.bitwise_count(_segment(differ, *part))
                    near &= run <= budget
                join_labels(labels, a[near], b[near])
    return labels


def _links_of_sorted_keys(batches: Iterator[pa.RecordBatch], max_bits: int, at_once: int = 200_000):
    """Links among rows that arrive sorted by key; whole keys are compared together."""
    held: list[np.ndarray] = []

    def compare(rows: np.ndarray) -> pa.RecordBatch:
        ids, prints = rows[2], rows[3].view(np.uint64)
        labels = link_within(rows[0], rows[1], prints, max_bits)
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[labels[linked]])], names=["a", "b"])

    for batch in batches:
        held.append(np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]))
        if sum(h.shape[1] for h in held) >= at_once:
            rows = np.concatenate(held, axis=1)
            last = int(np.searchsorted(rows[0], rows[0, -1]))  # the last key may go on
            if last:
                yield compare(rows[:, :last])
            held = [rows[:, last:]]
    if held:
        yield compare(np.concatenate(held, axis=1))


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the ids whose fingerprints are within ``max_bits``.

    ``prints`` has distinct ``fingerprint`` values with one long ``id`` each and
    should be a stored table, since it is read twice.  Every key contributes a
    spanning set of links, not all pairs.
    """
    ring = _segments(max_bits + 1)
    value = lambda shift, width: F.shiftrightunsigned("fingerprint", shift).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
    keyed = prints.select(
        "id",
        "fingerprint",
        F.inline(
            F.array(*[F.struct(F.lit(i).alias("origin"), value(*part).alias("value")) for i, part in enumerate(ring)])
        ),
    )
    # At most one row per segment value, 5 x 2^13 for four bits, and only those with more than a block.
    large = keyed.groupBy("origin", "value").count().where(F.col("count") > block_rows)
    large = large.select("origin", "value", F.ceil(F.col("count") / block_rows).cast("long").alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1).cast("long"))
    spread = keyed.join(F.broadcast(large), ["origin", "value"], "left").withColumn(
        "own", F.pmod(F.xxhash64("fingerprint"), blocks)
    )
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    rows = spread.select("*", other.alias("other")).select(
        F.xxhash64("origin", "value", F.least("own", "other"), F.greatest("own", "other")).alias("key"),
        "origin",
        "id",
        "fingerprint",
    )
    return (
        rows.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(lambda batches: _links_of_sorted_keys(batches, max_bits), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the row's
    own included.  Blank and null texts have fingerprint zero and are linked like
    any other.  Rows with a null id keep their fingerprint and take the component
    of the texts they are linked to, null if all of them lack an id.  Repeated
    rows are kept.  Other columns of ``docs`` are ignored.
    """
    short_batches(docs.sparkSession)
    own = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    prints, _ = store_step(with_fingerprint(own, "text", shingle_words).select("id", "fingerprint"), "fingerprints")
    texts, _ = store_step(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "fingerprints")
    found = connected_components(fingerprint_links(texts.dropna(), max_bits))
    named = texts.join(found, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "fingerprint").select(F.col("id").alias(doc_id), "fingerprint", "component_id")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, with the fingerprint as 16 hex digits."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """Documents without their near-duplicates: one row of each group stays.

    It is a row with the group's smallest ``doc_id``; rows without an id come last.
    Rows are told apart by a key of their own, stored with them, so ids may be
    null or repeated.
    """
    key = spare_name(docs, "row")
    stored, _ = store_step(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents")
    rows = stored.select(F.col(key).alias("row"), "doc_id")
    groups = near_duplicates(stored, doc_id=key).select(F.col(key).alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row"))
    kept = groups.join(rows, "row").groupBy("component_id").agg(first.alias("first")).select(F.col("first.row").alias(key))
    return stored.join(kept, key, "left_semi").select(docs.columns)
