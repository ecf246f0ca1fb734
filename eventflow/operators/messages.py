"""Message coding: payload text, JSON and delimited decoding, JSON encoding,
duplicate removal and schema conformance."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, StructField, StructType

from eventflow.functions.columns import field_at, utf8_text

# A message is identified by its place in the topic log.
MESSAGE_ID = ("topic", "partition", "offset")

_END = "_end"
_JSON_OPTIONS = {"allowSingleQuotes": "true", "mode": "PERMISSIVE"}


def _as_text(df: DataFrame, col: str) -> Column:
    if isinstance(df.schema[col].dataType, BinaryType):
        return utf8_text(col)
    return F.col(col)


def distinct_messages(
    df: DataFrame,
    id_columns: Sequence[str] = MESSAGE_ID,
    *,
    within: tuple[str, str] | None = None,
) -> DataFrame:
    """Keep one row per message, identified by topic, partition and offset.

    A topic landed twice holds verbatim copies under the same position; a
    payload the producer sent again has a new offset and is kept.  Project the
    columns a job needs before calling this, so the shuffle on the message id
    carries only those.

    On a stream every id seen is kept as state, which is exact but grows with
    the input.  ``within=(time_column, delay)`` bounds it: copies are removed
    while their broker time is within ``delay`` of the latest seen, and the
    state is dropped after that.  Rows older than that horizon are then
    dropped as late, so choose a delay longer than any replay lag.
    """
    if within is not None and df.isStreaming:
        time_column, delay = within
        return df.withWatermark(time_column, delay).dropDuplicatesWithinWatermark(list(id_columns))
    return df.dropDuplicates(list(id_columns))


def payload_text(df: DataFrame, col: str = "value", *, keep: Iterable[str] = (), alias: str = "text") -> DataFrame:
    """The payload bytes as UTF-8 text beside the ``keep`` columns.

    Null and invalid UTF-8 give null, an empty payload gives ''; the text is
    otherwise unchanged.
    """
    return df.select(*keep, _as_text(df, col).alias(alias))


def decode_json(
    df: DataFrame,
    schema: StructType,
    col: str = "value",
    *,
    keep: Iterable[str] = (),
    corrupt: str | None = None,
) -> DataFrame:
    """Parse each payload as one JSON object and flatten it into ``schema``'s columns.

    Field names match case-sensitively, single quotes are accepted, extra
    fields are ignored and missing ones are null.  A text field holding another
    JSON value keeps that value's JSON text; a mistyped field of another type is
    null.  Payloads that are null, empty, not UTF-8 or not one JSON object give
    all nulls and never fail the job.  With ``corrupt``, a boolean column of that
    name marks those undecodable payloads.
    """
    keep = list(keep)
    # Read as the first of two array elements, the second being a mark of our own, a payload
    # can hold neither several objects nor text behind its object.
    listed = F.concat(F.lit("["), _as_text(df, col), F.lit(f',{{"{_END}":true}}]'))
    parsed = F.from_json(listed, ArrayType(StructType([*schema.fields, StructField(_END, BooleanType())])), _JSON_OPTIONS)
    decoded = df.select(*keep, parsed.alias("_decoded"))
    record = F.when((F.size("_decoded") == 2) & F.col("_decoded")[1][_END], F.col("_decoded")[0])
    fields = [record[f.name].alias(f.name) for f in schema.fields]
    if corrupt is not None:
        fields.append(record.isNull().alias(corrupt))
    return decoded.select(*keep, *fields)


def decode_delimited(
    df: DataFrame, names: Sequence[str], col: str = "value", *, sep: str = ",", keep: Iterable[str] = ()
) -> DataFrame:
    """Split each line at ``sep`` (no quoting) into text columns by position.

    Missing fields are null, extra fields are ignored, text is not trimmed.
    """
    text = _as_text(df, col)
    return df.select(*keep, *[field_at(text, i, sep).alias(n) for i, n in enumerate(names)])


def encode_json(df: DataFrame, key: str, fields: Sequence[str], *, keep: Iterable[str] = ()) -> DataFrame:
    """Message rows: ``key`` as text and ``value``, a compact JSON object of ``fields``.

    Fields keep their order and types (numbers unquoted); null fields are left
    out; non-ASCII text is written as it is.
    """
    return df.select(
        *keep,
        F.col(key).cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(f) for f in fields])).alias("value"),
    )


def encode_pair(df: DataFrame, key: str | Column, value: str | Column, *, keep: Iterable[str] = ()) -> DataFrame:
    """Message rows whose ``key`` and ``value`` are two columns written as text."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return df.select(*keep, k.cast("string").alias("key"), v.cast("string").alias("value"))


def require_fields(schema: StructType, names: Iterable[str]) -> None:
    """Refuse a record schema that lacks any of ``names``."""
    have = {f.name for f in schema.fields}
    missing = [n for n in names if n not in have]
    if missing:
        raise ValueError(f"record schema lacks fields {missing}")


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto a declared record schema, failing before any data is read.

    Every field must exist in ``df`` (names compared case-insensitively) and be
    castable without loss to the declared type.  The result has exactly the
    declared columns, in order.
    """
    present = {c.lower() for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"input lacks fields {missing} of the record schema")
    return df.to(schema)
