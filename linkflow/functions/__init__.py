"""Column expressions shared by batch and streaming jobs (all JVM-side built-ins)."""

from linkflow.functions.codecs import (
    decode_position,
    encode_position,
    parse_any_json,
    variant_kind,
)
from linkflow.functions.timefmt import (
    bound_micros,
    format_day_first,
    parse_bound,
    parse_day_first,
    seconds_after,
    timestamp_from_micros,
)
from linkflow.functions.values import finite, is_valid_number, null_if_nan, weighted_mean

__all__ = [
    "bound_micros",
    "decode_position",
    "encode_position",
    "finite",
    "format_day_first",
    "is_valid_number",
    "null_if_nan",
    "parse_any_json",
    "parse_bound",
    "parse_day_first",
    "seconds_after",
    "timestamp_from_micros",
    "variant_kind",
    "weighted_mean",
]
