"""Fixed schemas of the telemetry data and the guards that check them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Simulator trajectory log, one row per platoon and simulation second.
TRAJECTORY = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("dn", T.IntegerType()),
        T.StructField("orig", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("t", T.LongType()),
        T.StructField("link", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("s", T.DoubleType()),
        T.StructField("v", T.DoubleType()),
    ]
)

# Records of the position topic, as a stream source delivers them.
MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The eight-field position message.
POSITION = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("position", T.FloatType()),
        T.StructField("spacing", T.FloatType()),
        T.StructField("speed", T.FloatType()),
    ]
)
TEXT_FIELDS = ("name", "origin", "destination", "time", "link")
NUMBER_FIELDS = ("position", "spacing", "speed")

# Stored per-(time, link) statistics documents.
LINK_STATS = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("vcount", T.LongType()),
        T.StructField("vspeed", T.DoubleType()),
        T.StructField("speed_sum", T.DoubleType()),
        T.StructField("speed_n", T.LongType()),
    ]
)

REPORT = T.StructType(
    [
        T.StructField(
            "min_vcount_edge",
            T.StructType([T.StructField("link", T.StringType()), T.StructField("vcount", T.LongType())]),
        ),
        T.StructField(
            "max_vspeed_edge",
            T.StructType([T.StructField("link", T.StringType()), T.StructField("vspeed", T.DoubleType())]),
        ),
    ]
)

# Link labels that are not road links.
WAITING = "waiting_at_origin_node"
TRIP_END = "trip_end"
EXCLUDED_LABELS = (WAITING,)

# Text form of every stored time: day first, whole seconds, no zone.
TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"


def require_columns(df: DataFrame, columns: Iterable[str] = ("vcount", "vspeed", "link")) -> DataFrame:
    """Raise ``ValueError`` unless every named column is present; returns ``df``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing} among {df.columns}")
    return df


def require_nonempty(df: DataFrame, what: str = "the specified time range") -> DataFrame:
    """Raise ``ValueError`` when ``df`` has no rows; returns ``df``.  Reads at most one row."""
    if df.isEmpty():
        raise ValueError(f"no rows in {what}")
    return df
