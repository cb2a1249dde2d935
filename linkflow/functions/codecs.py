"""JSON codecs for position messages.

Text fields accept a JSON string or a number (kept as its text), number
fields accept a number or a bare ``NaN`` (narrowed to a 32-bit float), and
any other JSON type nulls the field and marks the record bad.  Payloads
that are not one JSON object (including an object followed by more text)
are malformed.

Decoding takes two passes of Spark's JSON reader only where needed: every
payload is parsed once with the typed schema (the fast path).  A typed
parse cannot tell a JSON ``true`` or object in a text field from text, and
folds every type error into the corrupt-record column, so rows that show
either sign are parsed again into VARIANT fields, whose JSON types decide.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkflow.schemas import POSITION, TEXT_FIELDS

CORRUPT = "_corrupt"
_VARIANT_SCHEMA = ", ".join(f"`{f.name}` VARIANT" for f in POSITION.fields) + f", `{CORRUPT}` STRING"
_TYPED_SCHEMA = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in POSITION.fields) + f", `{CORRUPT}` STRING"
# Text a typed parse produces for a JSON object, array or boolean in a text field.
_NOT_TEXT = r"^(\{|\[|true$|false$)"
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value: str | Column) -> Column:
    """Message bytes as UTF-8 text (``CAST(value AS STRING)``)."""
    return _col(value).cast("string")


def parse_position_json(value: str | Column) -> Column:
    """Struct of the eight typed fields plus ``_corrupt`` (fast path).

    Null or empty payloads give a null struct; ``{}`` gives all-null fields.
    """
    return F.from_json(payload_text(value), _TYPED_SCHEMA, _JSON_OPTIONS)


def parse_position_variants(value: str | Column) -> Column:
    """Struct of the eight fields as VARIANT plus ``_corrupt`` for non-object payloads."""
    return F.from_json(payload_text(value), _VARIANT_SCHEMA, _JSON_OPTIONS)


def needs_recheck(typed: str | Column) -> Column:
    """True when the typed parse may hide a wrong JSON type or a non-object payload."""
    t = _col(typed)
    signs = [t.getField(CORRUPT).isNotNull()] + [t.getField(n).rlike(_NOT_TEXT) for n in TEXT_FIELDS]
    # Text such as "NaN" reads as a number, too.
    signs += [F.isnan(t.getField(f.name)) | is_infinite(t.getField(f.name)) for f in POSITION.fields if f.name not in TEXT_FIELDS]
    signs = [F.coalesce(s, F.lit(False)) for s in signs]
    return F.coalesce(F.greatest(*signs), F.lit(False))


def is_infinite(number: Column) -> Column:
    return F.abs(number) == F.lit(float("inf"))


def one_value(text: Column) -> Column:
    """True for text that is exactly one JSON value: as an array's content it makes one element."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def variant_kind(v: str | Column) -> Column:
    """JSON type of a variant: string, number, boolean, null, object or array."""
    value = _col(v)
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(value), F.lit("null"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema.rlike(_NUMERIC), F.lit("number"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("other"))
    )


def text_value(v: Column, kind: Column) -> Column:
    return F.when(kind.isin("string", "number"), F.try_variant_get(v, "$", "string"))


def number_value(v: Column, kind: Column) -> Column:
    return F.when(kind == "number", F.try_variant_get(v, "$", "float"))


def field_is_bad(kind: Column, text: bool) -> Column:
    accepted = ("string", "number", "null") if text else ("number", "null")
    return kind.isNotNull() & ~kind.isin(*accepted)


def ends_object(value: str | Column) -> Column:
    """True when the payload holds nothing after its JSON object.

    A position is a flat object, so almost always its first ``}`` is also the last
    character; only other payloads are checked for being one value (with a bare
    ``NaN`` taken as null, since that check knows no such number).
    """
    text = F.btrim(payload_text(value), F.lit(" \t\r\n"))
    plain = F.regexp_replace(text, r":\s*NaN\b", ":null")
    return F.coalesce(
        F.when(F.locate("}", text) == F.length(text), F.lit(True)).otherwise(text.endswith("}") & one_value(plain)),
        F.lit(False),
    )


def decode_position(typed: str | Column, variants: str | Column, whole: str | Column) -> list[Column]:
    """Columns of the decoded message from the two parses.

    ``typed`` is :func:`parse_position_json`; ``variants`` is
    :func:`parse_position_variants` for rows that need a recheck and null
    otherwise; ``whole`` is :func:`ends_object` of the payload (the reader
    stops after one value, so text after an object must be caught apart).
    Returns the eight typed fields, ``bad_type`` (some field had
    the wrong JSON type), ``malformed`` (payload was not one JSON object,
    including an object followed by more text; all fields are then null)
    and ``bad``.
    """
    fast = _col(typed)
    recheck = needs_recheck(fast)
    read = fast.isNotNull() & fast.getField(CORRUPT).isNull()
    extra = F.coalesce(read & ~_col(whole), F.lit(False))
    slow = variant_fields(_col(variants))
    fields = [
        F.when(extra, F.lit(None).cast(f.dataType))
        .when(recheck, slow[f.name])
        .otherwise(fast.getField(f.name))
        .alias(f.name)
        for f in POSITION.fields
    ]
    malformed = extra | F.when(recheck, slow["malformed"]).otherwise(F.lit(False))
    bad_type = ~malformed & F.when(recheck, slow["bad_type"]).otherwise(F.lit(False))
    return fields + [bad_type.alias("bad_type"), malformed.alias("malformed"), (bad_type | malformed).alias("bad")]


def variant_fields(p: Column) -> dict[str, Column]:
    out: dict[str, Column] = {}
    bad_fields: list[Column] = []
    for field in POSITION.fields:
        v = p.getField(field.name)
        kind = variant_kind(v)
        is_text = field.name in TEXT_FIELDS
        value = text_value(v, kind) if is_text else number_value(v, kind)
        endless = F.lit(False) if is_text else F.coalesce(is_infinite(value), F.lit(False))
        out[field.name] = F.when(~endless, value)
        bad_fields.append(field_is_bad(kind, is_text) | endless)
    out["bad_type"] = F.coalesce(F.greatest(*bad_fields), F.lit(False))
    out["malformed"] = F.coalesce(p.getField(CORRUPT).isNotNull(), F.lit(False))
    return out


def encode_position(
    name: str | Column = "name",
    origin: str | Column = "origin",
    destination: str | Column = "destination",
    time: str | Column = "time",
    link: str | Column = "link",
    position: str | Column = "position",
    spacing: str | Column = "spacing",
    speed: str | Column = "speed",
) -> Column:
    """The eight fields as one JSON object text; nulls written out, NaN and infinite numbers written as null."""
    numbers = {
        "position": _col(position),
        "spacing": _col(spacing),
        "speed": _col(speed),
    }
    fields = [
        _col(name).alias("name"),
        _col(origin).alias("origin"),
        _col(destination).alias("destination"),
        _col(time).alias("time"),
        _col(link).alias("link"),
    ]
    for key, number in numbers.items():
        narrow = number.cast("float")
        fields.append(F.when(~F.isnan(narrow) & ~is_infinite(narrow), narrow).alias(key))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def parse_any_json(value: str | Column) -> Column:
    """Schemaless parse of a payload to VARIANT; null when it is not one JSON value."""
    text = payload_text(value)
    return F.when(one_value(text), F.try_parse_json(text))
