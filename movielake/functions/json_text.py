"""Reading whole documents from JSON text under a schema, and finding the fields they carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Accept standard JSON only.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Whether a text is exactly one JSON object, apart from outer white space.

    The parser stops where a value ends and ignores what follows.  So the text is read twice, as
    the only element of an array and as the only field of an object: whatever follows the value
    would have to close both.
    """
    element = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT)
    field = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), "value map<string, string>", _STRICT)
    return F.coalesce((F.size(element) == 1) & field["value"].isNotNull(), F.lit(False))


def read_object(text: Column, schema: T.StructType) -> Column:
    """The fields of ``schema`` in a text that holds one JSON object.

    Fields are found by name, whatever their order; absent ones are NULL and so are values of
    another type.  Numbers are converted to the column's type.  Of a repeated field the last
    value counts.  Tell apart valid and damaged text with ``is_json_object`` first.
    """
    converted = F.try_variant_get(F.try_parse_json(text), "$", schema.simpleString())
    # Text with a repeated field name has no variant form.
    plain = F.from_json(text, schema, _STRICT)
    return F.coalesce(converted, plain)


def has_integer(text: Column, field: str) -> Column:
    """Whether the object in a JSON text has a ``field`` that is an integer within 64 bits."""
    return F.from_json(text, T.StructType([T.StructField(field, T.LongType())]), _STRICT)[field].isNotNull()


def _stored_type(kind: T.DataType) -> T.DataType:
    """Column type for values found in JSON: doubles for fractions, text where types conflict."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _stored_type(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_stored_type(kind.elementType))
    if isinstance(kind, (T.DecimalType, T.FloatType)):
        return T.DoubleType()
    return T.StringType() if isinstance(kind, (T.NullType, T.VariantType)) else kind


def object_fields(df: DataFrame, column: str) -> list[T.StructField]:
    """Fields of all JSON objects in ``column``, by name, with types that hold every value.

    Spark merges the types of the rows in one aggregation.  A field with values of unlike types,
    or with nulls only, is text.
    """
    found = df.agg(F.schema_of_variant_agg(F.try_parse_json(column)).alias("s")).first()["s"] or "VOID"
    if not found.startswith("OBJECT<") or found == "OBJECT<>":
        return []
    return _stored_type(T.DataType.fromDDL(found.replace("OBJECT<", "STRUCT<"))).fields
