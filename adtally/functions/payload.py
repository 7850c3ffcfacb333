"""Column expressions that decode the JSON payload of a log message.

A payload is read as UTF-8 (bytes that are not UTF-8 become U+FFFD) and must be exactly one JSON
object. Keys match case-sensitively; a JSON number in a string field keeps its text. A payload that
is null, empty, cut short, wrapped in an array or has text around the object gives null fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.schema import string_struct

# Key of an object put after the payload, to tell that the payload ended where its text does.
_END = "_end_of_payload"
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def payload_text(value: Column) -> Column:
    """The payload as UTF-8 text, with each invalid byte sequence replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def _followed_by_end(value: Column, schema: T.StructType) -> Column:
    """The payload parsed as the first element of an array whose second one marks the end.

    Text that is not exactly one object breaks the array, or gives it more or fewer elements.
    """
    text = F.concat(F.lit("["), payload_text(value), F.lit(f',{{"{_END}":"1"}}]'))
    fields = T.StructType([*schema.fields, T.StructField(_END, T.StringType())])
    return F.from_json(text, T.ArrayType(fields), _STRICT)


def _is_one_object(parsed: Column) -> Column:
    one = (F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull() & (F.get(parsed, F.lit(1))[_END] == "1")
    return F.coalesce(one, F.lit(False))


def parse_payload(value: Column, schema: T.StructType) -> Column:
    """A one-element array holding the parsed payload.

    Expand it with ``inline``: a generator is evaluated once per row, and the optimizer never
    pushes a filter on its output below it, so the JSON text is parsed exactly once per message
    however many fields and predicates read it.
    """
    return F.array(F.struct(_followed_by_end(value, schema).alias("_json")))


def decode_strings(df, names, value_col: str = "value", keep=(), flag: str | None = None):
    """Project ``keep`` columns and the named payload fields, decoded as strings.

    Fields are null unless the payload is one JSON object. With ``flag`` set, a boolean column of
    that name tells whether it is.
    """
    parsed = df.select(*keep, F.inline(parse_payload(F.col(value_col), string_struct(names))))
    ok = _is_one_object(F.col("_json"))
    cols = [F.col(c) for c in keep] + [F.when(ok, F.get("_json", F.lit(0))[name]).alias(name) for name in names]
    if flag:
        cols.append(ok.alias(flag))
    return parsed.select(*cols)


def is_json_object(value: Column) -> Column:
    """True when the payload is one well-formed JSON object, whatever its keys."""
    return _is_one_object(_followed_by_end(value, T.StructType([])))


def decode_typed(df, schema: T.StructType, value_col: str = "value", keep=()):
    """Decode the payload against a typed schema, field by field.

    A long or int field is filled only from a JSON integer in range; anything else in it, such as a
    quoted number, gives null there and leaves the other fields as they are.
    """
    value = F.col(value_col)
    parsed = F.from_json(payload_text(value), schema, _STRICT)
    staged = df.select(*keep, F.inline(F.array(F.struct(parsed.alias("_typed"), is_json_object(value).alias("_object")))))
    return staged.select(
        *[F.col(c) for c in keep],
        *[F.when(F.col("_object"), F.col("_typed")[f.name]).alias(f.name) for f in schema.fields],
    )
