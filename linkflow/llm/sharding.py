"""Uniformly shuffled shards of exact sizes, by a hypergeometric communication matrix.

Rows lie in buckets.  How many rows each bucket sends to each shard is drawn
first, as it would turn out in a uniform shuffle: row by row of a matrix whose
margins are the bucket sizes and the exact shard sizes.  Then every bucket is
permuted by itself and cut by its row of the matrix, the pieces are exchanged,
and every shard is permuted again.  All rows move by DataFrame operations only;
just the matrix, one number for each bucket and shard, is drawn in the driver.
"""

from __future__ import annotations

import json
from itertools import accumulate
from math import exp, lgamma
from random import Random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkflow.llm.common import spare_name
from linkflow.sources.tables import read_table

SHARDS = 16
ROWS_PER_BUCKET = 50_000
# Bounds the matrix; larger tables get larger buckets, whose sorts spill to disk.
MOST_BUCKETS = 50_000


def hypergeometric(good: int, bad: int, n: int, random: Random) -> int:
    """How many of ``n`` rows drawn from ``good + bad`` are good, for any table size.

    Takes the outcomes by their exact probabilities, outwards from the likeliest.
    """
    low, high = max(0, n - bad), min(n, good)
    if low == high:
        return low
    choose = lambda a, b: lgamma(a + 1) - lgamma(b + 1) - lgamma(a - b + 1)
    mode = min(high, max(low, (n + 1) * (good + 1) // (good + bad + 2)))
    chance = exp(choose(good, mode) + choose(bad, n - mode) - choose(good + bad, n))
    left, up, down = random.random() - chance, mode, mode
    above = below = chance
    while left > 0 and (above > 0 or below > 0):
        if up < high:
            above *= (good - up) * (n - up) / ((up + 1) * (bad - n + up + 1))
            up += 1
            if (left := left - above) <= 0:
                return up
        else:
            above = 0.0
        if down > low:
            below *= down * (bad - n + down) / ((good - down + 1) * (n - down + 1))
            down -= 1
            if (left := left - below) <= 0:
                return down
        else:
            below = 0.0
    return mode


def communication_matrix(rows: list[int], shard_sizes: list[int], seed: int) -> list[list[int]]:
    """Rows that each bucket sends to each shard, with exactly these margins."""
    random, room, matrix = Random(seed), list(shard_sizes), []
    for n in rows:
        sent, others = [], sum(room)
        for free in room:
            others -= free
            sent.append(hypergeometric(free, others, n, random))
            n -= sent[-1]
        room = [free - taken for free, taken in zip(room, sent)]
        matrix.append(sent)
    return matrix


def _literal_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table as a literal of the plan."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def _rank(part: list[str | Column], order: list[Column]) -> Column:
    return F.row_number().over(Window.partitionBy(*part).orderBy(*order)).cast("long")


def shuffle_into_shards(
    df: DataFrame, key: str = "doc_id", shards: int = SHARDS, seed: int = 0, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, 2 ... in each shard) to all rows.

    Shard sizes differ by one row at most and the order is a uniform shuffle that
    ``seed`` fixes.  Buckets follow the hash of ``key``, which should be (nearly)
    unique for them to be even; a null key is a value like any other.  Other
    columns stay, also nulls and repeated rows; columns named shard or slot are
    replaced.  An empty table stays empty.
    """
    spark, df = df.sparkSession, df.drop("shard", "slot")
    total = df.count()
    buckets = min(MOST_BUCKETS, max(1, -(-total // rows_per_bucket)))
    bucket, rank, piece = (spare_name(df, name) for name in ("bucket", "rank", "piece"))
    digest = lambda salt: F.xxhash64(F.lit(f"{seed}-{salt}"), F.col(key))
    # Rows that are equal in the key are ordered by everything else, so a retried task repeats its result.
    rest = F.xxhash64(*[F.col(c).cast("string") if t == "variant" or t.startswith("map") else F.col(c) for c, t in df.dtypes])
    placed = df.withColumn(bucket, F.pmod(digest("bucket"), F.lit(buckets)))
    sizes = {r[0]: r[1] for r in placed.groupBy(bucket).count().collect()}
    held = [sizes.get(b, 0) for b in range(buckets)]
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = communication_matrix(held, room, seed)

    # Cut each permuted bucket by its row of the matrix.
    cuts = [{"b": b, "upto": list(accumulate(sent))} for b, sent in enumerate(matrix)]
    cuts = _literal_table(spark, cuts, "b bigint, upto array<bigint>")
    permuted = placed.withColumn(rank, _rank([bucket], [digest("permute"), rest]))
    cut = permuted.join(F.broadcast(cuts), F.col(bucket) == F.col("b"))
    shard = F.size(F.filter("upto", lambda end: end < F.col(rank)))
    sent = cut.withColumn("shard", shard).drop("b", "upto", bucket, rank)

    # Permute each shard: rows go to random pieces, which are numbered one after the other.
    pieces = max(1, buckets // shards)
    if pieces == 1:
        slot = _rank(["shard"], [digest("slot"), rest]) - 1
        return sent.withColumn("slot", slot)
    dealt = sent.withColumn(piece, F.pmod(digest("piece"), F.lit(pieces)))
    counts = {(r[0], r[1]): r[2] for r in dealt.groupBy("shard", piece).count().collect()}
    starts = []
    for s in range(shards):
        before = accumulate((counts.get((s, p), 0) for p in range(pieces - 1)), initial=0)
        starts += [{"s": s, "p": p, "start": start} for p, start in enumerate(before)]
    starts = _literal_table(spark, starts, "s int, p bigint, start bigint")
    slot = _rank(["shard", piece], [digest("slot"), rest]) - 1
    numbered = dealt.withColumn("slot", slot).join(
        F.broadcast(starts), (F.col("shard") == F.col("s")) & (F.col(piece) == F.col("p"))
    )
    return numbered.withColumn("slot", F.col("slot") + F.col("start")).drop("s", "p", "start", piece)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shuffle_into_shards(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
