"""Byte-level BPE encoding and decoding of texts with a public vocabulary.

A pre-token's merges run in order of rank, leftmost first; many pre-tokens share a run.  The waiting pairs lie
in buckets, one for each rank, that hold positions in the linked list of parts; a
two-level bitmap over the ranks finds the next one by its lowest set bit.  A
merge leaves the neighbours' old entries behind, and they are skipped when their
turn comes.  So pre-tokens of n bytes take about n steps, however long each one is.
"""

from __future__ import annotations

import base64
import os
import sys
from array import array
from heapq import heappop, heappush
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm.common import short_batches, spare_name, utf8
from linkflow.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"

# The split pattern published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Encoded pre-tokens that a worker remembers (twice so many at most), and the longest one it keeps.
REMEMBERED = 300_000
REMEMBERED_CHARS = 64
# Texts whose new pre-tokens are merged together.
TEXTS_AT_ONCE = 64


def pack(ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit integers."""
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


class Codec:
    """Encoder and decoder for one vocabulary of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(PATTERN).findall
        self.recent: dict[str, bytes] = {}  # encoded pre-tokens; full, they become the older ones
        self.older: dict[str, bytes] = {}
        self.remembered = REMEMBERED

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed token ids of each pre-token; all share one queue, and no pair crosses from one to the next."""
        rank_of, data = self.ranks.get, b"".join(pieces)
        starts = list(accumulate(map(len, pieces), initial=0))
        stop = list(range(1, len(data) + 1))  # a part begins at its position and ends here
        before = list(range(-1, len(data)))
        for start in starts:
            before[start] = -1
        waits: list[int | None] = [None] * len(data)  # rank of the pair that begins here

        # Positions by rank, and which ranks have any: a bit for each rank in words of 256, a bit for each word.
        buckets: dict[int, list[int]] = {}
        words: dict[int, int] = {}
        top = 0

        def enqueue(rank: int, i: int) -> None:
            nonlocal top
            waits[i] = rank
            if rank in buckets:
                heappush(buckets[rank], i)
            else:
                buckets[rank] = [i]
                word = rank >> 8
                words[word] = words.get(word, 0) | 1 << (rank & 255)
                top |= 1 << word

        for i in range(len(data) - 1):
            if before[i + 1] >= 0 and (rank := rank_of(data[i : i + 2])) is not None:
                enqueue(rank, i)
        while top:
            word = (top & -top).bit_length() - 1
            lowest = words[word] & -words[word]
            rank = soonest = (word << 8) + lowest.bit_length() - 1
            bucket = buckets[rank]
            while bucket and soonest >= rank:
                i = heappop(bucket)
                if waits[i] != rank:  # left behind by another merge
                    continue
                middle = stop[i]
                end = stop[i] = stop[middle]
                waits[i] = waits[middle] = None
                if before[end] >= 0:
                    before[end] = i
                    if (new := rank_of(data[i : stop[end]])) is not None:
                        enqueue(new, i)
                        soonest = min(soonest, new)
                if (left := before[i]) >= 0:
                    waits[left] = None
                    if (new := rank_of(data[left:end])) is not None:
                        enqueue(new, left)
                        soonest = min(soonest, new)
            if not bucket:
                del buckets[rank]
                words[word] ^= lowest
                if not words[word]:
                    top ^= 1 << word

        packed = []
        for i, end in pairwise(starts):
            ids = []
            while i < end:
                ids.append(self.ranks[data[i : stop[i]]])
                i = stop[i]
            packed.append(pack(ids))
        return packed

    def _learn(self, pieces: set[str]) -> None:
        """Put the ids of all these pre-tokens among the recent ones."""
        if len(self.recent) >= self.remembered:
            self.recent, self.older = {}, self.recent
        unmerged = []
        for piece in pieces.difference(self.recent):
            if (ids := self.older.get(piece)) is not None:
                self.recent[piece] = ids
            elif (whole := self.ranks.get(piece.encode())) is not None:
                self.recent[piece] = pack([whole])
            else:
                unmerged.append(piece)
        self.recent.update(zip(unmerged, self.merge([piece.encode() for piece in unmerged])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, packed as little-endian unsigned 32-bit integers."""
        packed = []
        for begin in range(0, len(texts), TEXTS_AT_ONCE):
            split = [self.split(text) for text in texts[begin : begin + TEXTS_AT_ONCE]]
            pieces = set().union(*split)
            self._learn(pieces)
            packed += [b"".join(map(self.recent.__getitem__, own)) for own in split]
            for piece in pieces:
                if len(piece) > REMEMBERED_CHARS:
                    del self.recent[piece]
        return packed

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


_CODECS: dict[str, Codec] = {}


def codec(source: str, data: bytes) -> Codec:
    """The codec of a rank file's content, made once in each worker."""
    if source not in _CODECS:
        lines = (line.split() for line in data.splitlines() if line)
        _CODECS[source] = Codec({base64.b64decode(token): int(rank) for token, rank in lines})
    return _CODECS[source]


def _rank_file(spark: SparkSession, path: str | None):
    """A vocabulary file (about a megabyte) for all executors."""
    short_batches(spark)
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as file:
        return path, spark.sparkContext.broadcast(file.read())


def encode(
    docs: DataFrame, text: str = "text", ranks: str | None = None, remembered: int = REMEMBERED
) -> DataFrame:
    """Add ``token_ids`` (packed little-endian unsigned 32-bit integers) and ``n_tokens``.

    ``ranks`` is the path of a vocabulary's rank file, by default the English
    byte-level one in the folder that TOKENIZER_DIR names.  Whole texts are
    encoded, without special tokens; a null text counts as empty and has none.
    Columns of these names are replaced.  ``remembered`` trades a worker's memory
    for time: so many pre-tokens are not merged again.
    """
    source, data = _rank_file(docs.sparkSession, ranks)

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        own = codec(source, data.value)
        own.remembered = remembered
        return pa.array(own.encode([t or "" for t in texts.to_pylist()]), pa.binary())

    packed = docs.withColumn("token_ids", ids(F.col(text).cast("string")))
    return packed.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def decode(tokens: DataFrame, token_ids: str = "token_ids", ranks: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that each row's packed token ids stand for; null ids give none."""
    source, data = _rank_file(tokens.sparkSession, ranks)

    @F.arrow_udf("binary")
    def content(packed: pa.Array) -> pa.Array:
        own = codec(source, data.value)
        return pa.array([own.decode(p) for p in utf8(packed)], pa.binary())

    return tokens.withColumn("decoded", content(token_ids))


def encode_and_decode(
    docs: DataFrame, text: str = "text", ranks: str | None = None, remembered: int = REMEMBERED
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decoded``, as ``decode(encode(docs))`` does.

    Both directions run in one Python function, so a task needs one worker with
    one vocabulary instead of two.
    """
    source, data = _rank_file(docs.sparkSession, ranks)

    @F.arrow_udf("token_ids binary, decoded binary")
    def both(texts: pa.Array) -> pa.Array:
        own = codec(source, data.value)
        own.remembered = remembered
        ids = own.encode([t or "" for t in texts.to_pylist()])
        columns = [pa.array(ids, pa.binary()), pa.array(map(own.decode, ids), pa.binary())]
        return pa.StructArray.from_arrays(columns, ["token_ids", "decoded"])

    coded = spare_name(docs, "coded")
    return (
        docs.withColumn(coded, both(F.col(text).cast("string")))
        .withColumns({"token_ids": F.col(coded)["token_ids"], "decoded": F.col(coded)["decoded"]})
        .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))
        .drop(coded)
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the number of tokens and digests of its ids and of their decoded bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_and_decode(docs).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
