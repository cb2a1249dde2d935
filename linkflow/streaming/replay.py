"""Paced replay of recorded runs: one micro-batch per tick, in tick order.

A ``rate-micro-batch`` source is the clock: it emits one row per trigger
and its batch id is the tick index.  Each batch touches only that tick's
folder of a replay store partitioned by tick, so a batch never scans the
whole recording.  Rows that go out as recorded are released by moving their folder in
one step, which is how files are handed to a stream that watches the target; rows that
are stamped on the way are written anew, a few ticks at a time, and released in tick order.
``processingTime`` paces the batches; the caller (or :func:`replay_to_end`) stops the
query after the last tick.
"""

from __future__ import annotations

import threading
from collections import deque
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkflow.functions import encode_position, format_day_first
from linkflow.operators.trajectories import publishable
from linkflow.session import job_dir, scoped_conf, use_utc
from linkflow.sources.tables import hadoop_fs, path_exists, scan_order, sim_runs, trajectories

EMITTED_SCHEMA = "run_id BIGINT, batch_index BIGINT, t BIGINT, name STRING, link STRING, speed FLOAT"
FIELDS_SCHEMA = (
    "run_id BIGINT, t BIGINT, name STRING, origin STRING, destination STRING, link STRING, "
    "position FLOAT, spacing FLOAT, speed FLOAT"
)
# A replay writes two small checkpoint files a tick; this manager takes a quarter of the default one's time for them.
CHECKPOINT_FILES = "spark.sql.streaming.checkpointFileManagerClass"
QUICK_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def build_replay_store(published: DataFrame, target: str, columns: Sequence[str | Column]) -> None:
    """Store ``columns`` of the published rows by tick index (t / step), which they can use as ``tick``."""
    tick = (F.col("t") / F.col("step")).cast("long")
    rows = published.withColumn("tick", tick).withColumn("_seq", scan_order())
    # Range partitioning with the scan order as last key splits a crowded tick over tasks.
    # The number is given, as small partitions would be merged and one task create the files of all ticks.
    tasks = int(published.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["tick", "run_id", "t", "_seq"]
    rows = rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    rows.select("tick", *columns).write.partitionBy("tick").parquet(target)


def start_replay(
    spark: SparkSession,
    store: str,
    last_tick: int,
    emit,
    pace_s: float,
    checkpoint: str,
) -> tuple[StreamingQuery, threading.Event]:
    """Emit tick 0, 1, ... of the store, one per trigger; sets the event after ``last_tick``.

    ``emit`` gets the folder of a tick's rows and the tick; ticks without rows are passed over.
    """
    done = threading.Event()
    clock = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()

    def handle(_: DataFrame, batch_id: int) -> None:
        if batch_id > last_tick:
            done.set()
            return
        # Only this tick's folder is listed, however long the recording is.
        if path_exists(spark, f"{store}/tick={batch_id}"):
            emit(f"{store}/tick={batch_id}", batch_id)
        if batch_id == last_tick:
            done.set()

    writer = (
        clock.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=f"{int(pace_s * 1000)} milliseconds")
    )
    with scoped_conf(spark, {CHECKPOINT_FILES: spark.conf.get(CHECKPOINT_FILES, None) or QUICK_FILES}):
        query = writer.start()
    return query, done


def _tick_folder(target: str, tick: int) -> str:
    return f"{target}/batch={tick:012d}"


def _release_tick(spark: SparkSession, folder: str, target: str, tick: int) -> None:
    """Move a tick's rows to where they are read, all at once."""
    fs, source = hadoop_fs(spark, folder)
    _, released = hadoop_fs(spark, _tick_folder(target, tick))
    fs.mkdirs(released.getParent())
    if not fs.rename(source, released):
        raise RuntimeError(f"tick {tick} could not be moved to {target}")


def _write_tick(rows: DataFrame, target: str, tick: int) -> None:
    # Ticks are small and many: no marker file beside each.
    writer = rows.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.parquet(_tick_folder(target, tick))


class TickSender:
    """Writes ticks side by side and releases each one only after the tick before it.

    ``send`` takes a function that gives the tick's rows.  It waits while ``in_flight``
    ticks are on their way, and fails if one of them did.
    """

    def __init__(self, spark: SparkSession, staging: str, target: str, in_flight: int = 8):
        self.spark, self.staging, self.target, self.in_flight = spark, staging, target, in_flight
        self._pool = ThreadPoolExecutor(in_flight)
        self._sent: deque[Future] = deque()

    def send(self, rows: Callable[[], DataFrame], tick: int) -> None:
        while len(self._sent) >= self.in_flight:
            self._sent.popleft().result()
        self._sent.append(self._pool.submit(self._deliver, rows, tick, self._sent[-1] if self._sent else None))

    def _deliver(self, rows: Callable[[], DataFrame], tick: int, before: Future | None) -> None:
        _write_tick(rows(), self.staging, tick)
        if before is not None:
            before.result()
        _release_tick(self.spark, _tick_folder(self.staging, tick), self.target, tick)

    def flush(self) -> None:
        """Wait until all ticks are released."""
        self._pool.shutdown()
        for sent in self._sent:
            sent.result()


def _read_ticks(spark: SparkSession, target: str, schema: str) -> DataFrame:
    rows = spark.read.schema(f"{schema}, batch STRING").parquet(target) if path_exists(spark, target) else spark.createDataFrame([], schema)
    return rows.drop("batch")


def replay_to_end(query: StreamingQuery, done: threading.Event, timeout_s: float | None = None) -> None:
    """Wait until the last tick was emitted (or the query failed), then stop the query."""
    while not done.wait(0.5):
        if not query.isActive:
            break
        if timeout_s is not None:
            timeout_s -= 0.5
            if timeout_s <= 0:
                query.stop()
                raise TimeoutError("the replay did not reach its last tick in time")
    query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _last_tick(runs: DataFrame) -> int:
    """The last tick index of the longest run; -1 without runs."""
    last = runs.where("step > 0").agg(F.max(F.floor((F.col("duration") - 1) / F.col("step")))).first()[0]
    return -1 if last is None else int(last)


def replay_run(
    spark: SparkSession,
    sf_dir: str,
    run_id: int | None = None,
    root: str | None = None,
    pace_s: float | None = None,
) -> DataFrame:
    """Replay one run at one tick per ``step`` seconds (or ``pace_s``); returns the emitted rows.

    Without ``run_id`` all runs are replayed side by side, at the smallest step.
    Output rows carry ``batch_index``; batches are emitted in increasing order.
    """
    use_utc(spark)
    root = root or job_dir(spark, "replay_run")
    runs = sim_runs(spark, sf_dir)
    if run_id is None:
        runs = runs.where("step > 0")
    else:
        runs = runs.where(F.col("run_id") == F.lit(run_id))
    step = runs.agg(F.min("step")).first()[0]
    if step is None and run_id is not None:
        raise ValueError(f"run {run_id} is not recorded")
    if step is not None and step <= 0:
        raise ValueError("step must be positive")
    emitted = ["run_id", F.col("tick").alias("batch_index"), "t", "name", "link", F.col("v").cast("float").alias("speed")]
    build_replay_store(publishable(trajectories(spark, sf_dir), runs), f"{root}/store", emitted)
    out, checkpoint = f"{root}/emitted", f"{root}/_checkpoint"

    def emit(folder: str, tick: int) -> None:
        _release_tick(spark, folder, out, tick)

    last_tick = _last_tick(runs)
    if last_tick >= 0:
        query, done = start_replay(spark, f"{root}/store", last_tick, emit, step if pace_s is None else pace_s, checkpoint)
        replay_to_end(query, done)
    return _read_ticks(spark, out, EMITTED_SCHEMA)


def publish_live_replay(
    spark: SparkSession,
    sf_dir: str,
    root: str | None = None,
    pace_s: float = 0.0,
) -> DataFrame:
    """Publish every run tick by tick, stamping each row with the wall clock at send time.

    ``pace_s`` seconds pass between ticks, none by default; the step reproduces a
    real-time publisher.  Stamps are in whole seconds, so ticks sent faster than one a
    second can share one.  The topic holds each message's ``key`` and ``value`` beside
    its fields.  Returns the sent messages with their send stamp.
    """
    use_utc(spark)
    root = root or job_dir(spark, "publish_live_replay")
    runs = sim_runs(spark, sf_dir)
    published = publishable(trajectories(spark, sf_dir), runs)
    narrowed = [F.when(~F.isnan(c), F.col(c)).cast("float").alias(name) for c, name in (("x", "position"), ("s", "spacing"), ("v", "speed"))]
    fields = ["run_id", "t", "name", F.col("orig").alias("origin"), F.col("dest").alias("destination"), "link", *narrowed]
    build_replay_store(published, f"{root}/store", fields)
    last_tick = _last_tick(runs)
    topic, checkpoint = f"{root}/topic", f"{root}/_checkpoint"
    sender = TickSender(spark, f"{root}/sending", topic)
    record = {"value": encode_position().cast("binary"), "key": F.lit(None).cast("binary")}

    def emit(folder: str, tick: int) -> None:
        sent_at = datetime.now(timezone.utc)

        def stamped() -> DataFrame:
            rows = spark.read.schema(FIELDS_SCHEMA).parquet(folder)
            return rows.withColumn("time", format_day_first(F.lit(sent_at))).withColumns(record)

        sender.send(stamped, tick)

    if last_tick >= 0:
        query, done = start_replay(spark, f"{root}/store", last_tick, emit, pace_s, checkpoint)
        try:
            replay_to_end(query, done)
        finally:
            sender.flush()
    schema = (
        "run_id BIGINT, t BIGINT, name STRING, origin STRING, destination STRING, time STRING, link STRING, "
        "position FLOAT, spacing FLOAT, speed FLOAT, value BINARY"
    )
    return _read_ticks(spark, topic, schema).withColumn("value", F.col("value").cast("string"))
