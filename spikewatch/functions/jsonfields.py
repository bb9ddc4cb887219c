"""Typed access to JSON topic records.

Topic records are flat JSON objects written by the normalisers. They are read
with ``from_json`` against a fixed schema: fields are matched by exact name, a
field of the wrong JSON kind becomes NULL on its own, and bare ``NaN`` (which
Python writers emit) is accepted and then nulled by :func:`finite`.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Follows the record in one array, so text after the record breaks the parse or
# shows as a further element instead of being ignored.
_END = "__end_of_record__"
STRICT = {"allowSingleQuotes": "false"}


def utf8_text(binary: Column) -> Column:
    """The bytes as text when they are valid UTF-8, else NULL."""
    text = binary.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def json_struct(text: Column, fields: list[tuple[str, T.DataType]]) -> Column:
    """Parse JSON text into a struct of ``fields``; NULL unless it is exactly one JSON object.

    Fields are matched by exact name; a number field of the wrong kind is NULL
    on its own while the other fields keep their values. Text fields are read
    as variants, so :func:`text_field` can tell a JSON string from a number or
    object in the same place (a plain string schema would take any value's
    JSON text).
    """
    record = T.StructType([T.StructField(n, T.VariantType() if isinstance(t, T.StringType) else t)
                           for n, t in fields] + [T.StructField(_END, T.BooleanType())])
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":true}}]')), T.ArrayType(record), STRICT)
    # The one-element array binds the parse, which then runs once.
    return F.get(F.transform(F.array(parsed), lambda r: F.when(
        (F.size(r) == 2) & F.get(r, F.lit(1))[_END], F.get(r, F.lit(0)))), F.lit(0))


def json_value_sql(text: str) -> str:
    """SQL for a column of text as a variant; NULL unless it is exactly one JSON value.

    An object that repeats a name is NULL too, unless the session is set up by
    :func:`accept_repeated_names`.
    """
    parsed = (f"from_json(concat('[', {text}, ',{{\"{_END}\":true}}]'), 'array<variant>', "
              "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))")
    return (f"get(transform(array({parsed}), r -> CASE WHEN size(r) = 2 "
            f"AND try_variant_get(r[1], '$.{_END}', 'boolean') THEN r[0] END), 0)")


def accept_repeated_names(spark: SparkSession) -> None:
    """Let variants take JSON objects that repeat a name; the last value counts, as in most JSON readers."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def text_field(field: Column) -> Column:
    """A variant field's text when it holds a JSON string, else NULL."""
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def finite(x: Column) -> Column:
    """The value when it is a finite number, else NULL (NaN and infinities)."""
    return F.when(F.abs(x) < F.lit(float("inf")), x)
