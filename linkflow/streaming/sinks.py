"""Tables that streams write, and the log that says which of their micro-batches count.

Every attempt to write a micro-batch gets a name of its own.  Once all its rows are
stored, a new version of the table's log names it; readers only see batches that the
newest version names.  So a failed attempt leaves nothing visible, whatever the store
can do, and several tables that share a log change together.

The log also keeps which planned batch of the stream's checkpoint was stored last and,
beside it, the offsets of the records of each batch.  A batch that is run again is
passed over.  If the checkpoint does not continue where the table ends, because it is a
new one or an older one that was put back, records that the table already holds are
left out.  Stored records stay, also when the topic has dropped them since.

Many small batches are folded into larger ones as they gather: sixteen of one size
become one of the next, so a reader opens a few batches however long the stream runs.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from linkflow.session import scoped_conf
from linkflow.sources.tables import hadoop_fs, typed
from linkflow.streaming.offsets import RANGES, merge_ranges, not_within, offset_ranges

BATCH = "batch"
PARQUET_MICROS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
FOLD_AFTER = 16
# Log versions that stay readable behind the newest one.
KEPT_VERSIONS = 20


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


class BatchLog:
    """The versions of a log; each lists the batches that count, oldest first."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self._written: list[str] = []

    def _versions(self, spark: SparkSession) -> list[str]:
        fs, folder = hadoop_fs(spark, self.path)
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(n for n in names if n.endswith(".json"))

    def read(self, spark: SparkSession) -> dict:
        """``version``, ``batches`` and ``known``: up to which number records are looked up before they are stored."""
        versions = self._versions(spark)
        return json.loads(_read_text(spark, f"{self.path}/{versions[-1]}")) if versions else {"version": 0, "batches": [], "known": 0}

    def commit(self, spark: SparkSession, state: dict) -> dict:
        """Make ``state`` the newest version; fails if another writer was faster."""
        state = state | {"version": state["version"] + 1}
        name = f"{self.path}/{state['version']:012d}.json"
        fs, final = hadoop_fs(spark, name)
        _, draft = hadoop_fs(spark, f"{self.path}/_draft-{uuid.uuid4().hex}")
        out = fs.create(draft)
        out.write(bytearray(json.dumps(state).encode()))
        out.close()
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another stream writes to the tables of {self.path}")
        self._written.append(name)
        if len(self._written) > KEPT_VERSIONS:
            fs.delete(hadoop_fs(spark, self._written.pop(0))[1], False)
        return state


@dataclass(frozen=True)
class StreamTable:
    """A table that a stream appends to.

    With a ``location`` each batch is a folder of files in any file format; without
    one, ``fmt`` and ``options`` address the table and its rows carry their batch in a
    column.  ``fold`` turns the rows of several batches into fewer that mean the same.
    """

    location: str | None
    schema: str
    partition_by: tuple[str, ...] = ()
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    log: str | None = None
    fold: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def batch_log(self) -> BatchLog:
        if not (self.log or self.location):
            raise ValueError("a table without a location needs a folder for its log")
        return BatchLog(self.log or f"{self.location}/_log")

    def write(self, df: DataFrame, tag: str) -> None:
        with scoped_conf(df.sparkSession, PARQUET_MICROS):
            if self.location is None:
                df.withColumn(BATCH, F.lit(tag)).write.format(self.fmt).options(**self.options).mode("append").save()
            else:
                writer = df.write.format(self.fmt).options(**self.options).partitionBy(*self.partition_by)
                writer.save(f"{self.location}/{BATCH}={tag}")

    def read(self, spark: SparkSession, tags: Sequence[str] | None = None) -> DataFrame:
        """The rows of all batches that count (or of ``tags``) with their ``batch``; batches sort in the order they came."""
        if tags is None:
            tags = [b["tag"] for b in self.batch_log().read(spark)["batches"]]
        full = f"{self.schema}, {BATCH} STRING"
        if not tags:
            return spark.createDataFrame([], full)
        reader = spark.read.format(self.fmt).options(**self.options)
        if self.location is None:
            return typed(reader.load(), T.StructType.fromDDL(full)).where(F.col(BATCH).isin(*tags))
        paths = [f"{self.location}/{BATCH}={tag}" for tag in tags]
        return reader.schema(full).option("basePath", self.location).load(paths)


def planned(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A name for a planned batch of a checkpoint; the same only if the same plan is run again."""
    if batch_id < 0:
        return ""
    place = f"{checkpoint.rstrip('/')}/offsets/{batch_id}"
    return hashlib.sha1((_read_text(spark, place) or place).encode()).hexdigest()


def _tag(number: int) -> str:
    return f"{number:012d}-{uuid.uuid4().hex[:12]}"


def _ranges(spark: SparkSession, log: BatchLog, batches: list[dict]) -> DataFrame:
    return spark.read.schema(RANGES).parquet(*[f"{log.path}/offsets/{b['tag']}" for b in batches])


def _fold_batches(spark: SparkSession, log: BatchLog, state: dict, tables: Sequence[StreamTable], after: int) -> None:
    """While the newest batches are ``after`` of one size, make one of the next size of them."""
    batches = state["batches"]
    while len(batches) >= after and len({b["size"] for b in batches[-after:]}) == 1:
        batches, folded = batches[:-after], batches[-after:]
        newest = folded[-1] | {"size": folded[-1]["size"] + 1, "tag": _tag(folded[-1]["number"])}
        for table in tables:
            rows = table.fold(table.read(spark, [b["tag"] for b in folded]))
            table.write(rows.drop(BATCH), newest["tag"])
        merge_ranges(_ranges(spark, log, folded)).write.parquet(f"{log.path}/offsets/{newest['tag']}")
        batches = [*batches, newest]
        known = newest["number"] if folded[0]["number"] <= state["known"] else state["known"]
        state = log.commit(spark, state | {"batches": batches, "known": known})


def batch_writer(
    write: Callable[[DataFrame, str], None],
    tables: Sequence[StreamTable],
    checkpoint: str,
    by_record: bool = True,
    each_once: bool = False,
    fold_after: int = FOLD_AFTER,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores every micro-batch of a stream once.

    ``write(rows, tag)`` stores the batch in all ``tables``, which share one log.

    ``by_record``: rows of the stream are topic records with their identity.  Records
    that the topic itself delivers twice are kept, unless ``each_once``.  Streams of
    other rows have no identity to go by: on them a new checkpoint starts the tables
    over, and an older one takes them back to where it stands.
    """
    log = tables[0].batch_log()

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = log.read(spark)
        batches, known = state["batches"], state["known"]
        plans = [b["plan"] for b in batches]
        plan, before = (planned(spark, checkpoint, i) for i in (batch_id, batch_id - 1))
        continues = before == (plans[-1] if plans else "")
        if plan in plans and (by_record or plan == plans[-1]):
            return
        if not by_record and not continues:
            batches = batches[: plans.index(before) + 1] if before in plans else []
        number = batches[-1]["number"] + 1 if batches else 1
        if by_record and batches and (each_once or not continues):
            known = number - 1
        rows = batch.dropDuplicates(["topic", "partition", "offset"]) if each_once else batch
        if by_record and known:
            rows = not_within(rows, _ranges(spark, log, [b for b in batches if b["number"] <= known]))
        tag = _tag(number)
        if by_record:
            rows = rows.persist()  # the source delivers a batch once
        try:
            write(rows, tag)
            if by_record:
                offset_ranges(rows).write.parquet(f"{log.path}/offsets/{tag}")
        finally:
            rows.unpersist()
        batches = [*batches, {"number": number, "tag": tag, "plan": plan, "size": 0}]
        state = log.commit(spark, state | {"batches": batches, "known": known})
        if by_record and all(t.location for t in tables):
            _fold_batches(spark, log, state, tables, fold_after)

    return handle


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def start_batches(
    stream: DataFrame,
    write: Callable[[DataFrame, str], None],
    tables: Sequence[StreamTable],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    output_mode: str = "append",
    **storing,
) -> StreamingQuery:
    """Start a query that stores its micro-batches as :func:`batch_writer` says.

    It ends once the source is drained, or with ``available_now=False`` runs on until it
    is stopped, with a batch every ``processing_time`` or as soon as there are new rows.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.foreachBatch(batch_writer(write, tables, checkpoint, **storing)).start()
