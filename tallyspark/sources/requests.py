"""The raw request log as typed requests.

Each request body is JSON text as received.  ``read_requests`` parses it
into a map of top-level keys to their values as text, keeping an explicit
JSON null apart from an absent key, and sets malformed bodies aside with a
reason.  It works the same on a static table and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELDS = T.MapType(T.StringType(), T.StringType(), True)
TYPED = ("active", "delete", "permissions")
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_body(body: Column) -> tuple[Column, Column, Column]:
    """(fields, malformed, reason) for one JSON body.

    The body is read as the only element of a JSON list, so text after the
    object, a second object, single quotes and NaN make it malformed.  A
    string map renders numbers as text and lists and objects as compact JSON.
    """
    listed = F.concat(F.lit("["), body, F.lit("]"))

    def only(element: T.DataType) -> tuple[Column, Column]:
        values = F.from_json(listed, T.ArrayType(element), _STRICT)
        return values, F.coalesce(F.size(values) == 1, F.lit(False))

    maps, one_map = only(FIELDS)
    fields = F.when(one_map, F.get(maps, F.lit(0)))
    _, one_value = only(T.StringType())
    reason = F.when(fields.isNull(), F.when(one_value, F.lit("not_object")).otherwise(F.lit("not_json")))
    return fields, fields.isNull(), reason


def quoted_fields(body: Column) -> Column:
    """Which fields that must be booleans or lists hold JSON text instead.

    The text of ``"true"`` and that of ``true`` are the same in ``fields``.
    """
    value = F.try_parse_json(body)
    is_text = [F.schema_of_variant(F.try_variant_get(value, f"$.{name}", "variant")) == "STRING" for name in TYPED]
    return F.array_compact(F.array(*[F.when(text, F.lit(name)) for text, name in zip(is_text, TYPED)]))


def read_requests(request_log: DataFrame) -> DataFrame:
    """One row per distinct ``seq`` with parsed fields, malformed flag and ``quoted`` fields.

    Redelivered copies share their ``seq`` and are identical, so a plain
    distinct drops them exactly, with a hash aggregation.
    """
    fields, malformed, reason = parse_body(F.col("body"))
    return request_log.distinct().select(
        "seq", "received_at", "kind", "target_id",
        fields.alias("fields"), malformed.alias("malformed"), reason.alias("reason"),
        quoted_fields(F.col("body")).alias("quoted"),
    )


def requests_of(requests: DataFrame, kind: str) -> DataFrame:
    return requests.where(F.col("kind") == kind)


def field(name: str) -> Column:
    """The text of one body field; null when absent or JSON null."""
    return F.col("fields").getItem(name)


def typed_field(name: str) -> Column:
    """The text of a field that must be a boolean or a list; null also when the body gives it as JSON text."""
    return F.when(~F.array_contains("quoted", name), field(name))


def has_key(name: str) -> Column:
    """Whether the body names the key at all (even with a null value)."""
    return F.coalesce(F.map_contains_key(F.col("fields"), F.lit(name)), F.lit(False))
