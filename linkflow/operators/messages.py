"""Operators on raw topic records: decoding, classification and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.functions import parse_day_first
from linkflow.functions.codecs import (
    decode_position,
    ends_object,
    needs_recheck,
    parse_position_json,
    parse_position_variants,
)

RECORD_ID = ("topic", "partition", "offset")


def decode_messages(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Decode every record into the eight position fields plus ``bad``.

    One row per input row.  Bad payloads stay as rows: non-object text gives
    all-null fields, a field of the wrong JSON type is nulled on its own.
    Also returns ``malformed`` and ``bad_type`` for classification.
    """
    # The parse goes through a one-element explode: a generator is evaluated
    # once per row, and the optimizer cannot inline it into later filters and
    # projections, which would otherwise repeat the JSON parse per reference.
    parsed = F.struct(parse_position_json("value").alias("t"), ends_object("value").alias("whole"))
    typed = records.select(*keep, "value", F.explode(F.array(parsed)).alias("_g"))
    typed = typed.select(*keep, "value", F.col("_g.t").alias("_t"), F.col("_g.whole").alias("_whole"))
    recheck = F.when(needs_recheck("_t"), parse_position_variants("value"))
    both = typed.select(*keep, "value", "_t", "_whole", F.explode(F.array(recheck)).alias("_v"))
    return both.select(*keep, "value", *decode_position("_t", "_v", "_whole"))


def is_empty_value(value: str = "value"):
    return F.col(value).isNull() | (F.length(F.col(value)) == 0)


def with_event_time(decoded: DataFrame, time_col: str = "time") -> DataFrame:
    """Add ``event_time`` (day-first text parsed as UTC) and ``event_date``."""
    event_time = parse_day_first(time_col)
    return decoded.withColumn("event_time", event_time).withColumn("event_date", F.to_date("event_time"))


def classify(decoded: DataFrame) -> DataFrame:
    """Quarantine reason for each decoded row (first that applies), null when clean.

    Reasons in order: empty, malformed, bad_type, missing_time,
    missing_link, bad_time.  Adds ``event_time``, ``reason`` and ``status``.
    """
    df = decoded if "event_time" in decoded.columns else with_event_time(decoded)
    reason = (
        F.when(is_empty_value(), F.lit("empty"))
        .when(F.col("malformed"), F.lit("malformed"))
        .when(F.col("bad_type"), F.lit("bad_type"))
        .when(F.col("time").isNull(), F.lit("missing_time"))
        .when(F.col("link").isNull(), F.lit("missing_link"))
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
    )
    return df.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantined"))
    )


def clean_positions(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Decoded rows that carry everything the statistics need (repeats included)."""
    return classify(decode_messages(records, keep)).where(F.col("status") == "clean")


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies of a record are equal rows.

    Partial aggregation collapses copies map-side, so a record repeated
    many times costs one row in the shuffle.
    """
    return records.dropDuplicates(list(RECORD_ID))


def lag_seconds(later: str, earlier: str):
    """``later - earlier`` in seconds with microsecond fractions."""
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(1_000_000.0)

