"""JSON inspection with Spark's VARIANT functions.

``try_parse_json`` turns text into a VARIANT (null when the text is not
JSON); ``variant_get`` addresses a path, returning SQL NULL when the path is
absent and a VARIANT null when the JSON value is ``null``; and
``schema_of_variant`` names the JSON type of a value.  Together they tell an
absent key from a null one and a bare number from a quoted one, per row,
without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGRAL_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text) -> Column:
    """VARIANT of the text, or null when it is not exactly one valid JSON value.

    The parser stops after the first value.  Only text that is a single value
    stays valid both as the one element of an array and as a field of an object.
    """
    text = _col(text)
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(in_object.isNotNull(), F.variant_get(in_array, "$[0]", "variant"))


def utf8_text(binary) -> Column:
    """The bytes as text when they are valid UTF-8, else null."""
    s = _col(binary).cast("string")
    return F.when(F.is_valid_utf8(s), s)


def _variant_get(v: Column, path: str) -> Column:
    """The VARIANT at a JSON path; SQL NULL when the path is absent."""
    return F.variant_get(v, path, "variant")


def kind(v: Column, path: str | None = None) -> Column:
    """JSON type name of the value (``BIGINT``, ``DECIMAL(4,2)``, ``STRING``, ``OBJECT<...>``, ``VOID``...)."""
    target = v if path is None else _variant_get(v, path)
    return F.schema_of_variant(target)


def present(v: Column, path: str) -> Column:
    """The key exists (its value may be JSON null)."""
    return _variant_get(v, path).isNotNull()


def is_null(v: Column, path: str) -> Column:
    """The key exists and holds JSON null."""
    return F.coalesce(F.is_variant_null(_variant_get(v, path)), F.lit(False))


def is_object(k: Column) -> Column:
    return F.coalesce(k.startswith("OBJECT"), F.lit(False))


def is_array(k: Column) -> Column:
    return F.coalesce(k.startswith("ARRAY"), F.lit(False))


def is_string(k: Column) -> Column:
    return F.coalesce(k == "STRING", F.lit(False))


def is_boolean(k: Column) -> Column:
    return F.coalesce(k == "BOOLEAN", F.lit(False))


def is_integral(k: Column) -> Column:
    return F.coalesce(k.isin(*INTEGRAL_TYPES) | k.rlike(r"^DECIMAL\(\d+,0\)$"), F.lit(False))


def is_number(k: Column) -> Column:
    return F.coalesce(
        k.isin(*INTEGRAL_TYPES, "FLOAT", "DOUBLE") | k.startswith("DECIMAL"), F.lit(False)
    )


TYPE_TESTS = {
    "object": is_object, "array": is_array, "string": is_string, "boolean": is_boolean,
    "integral": is_integral, "number": is_number,
}


def has_type(v: Column, path: str, json_type: str) -> Column:
    return TYPE_TESTS[json_type](kind(v, path))


def value(v: Column, path: str, spark_type: str) -> Column:
    """The value at the path cast to a Spark type, null when absent or not convertible."""
    return F.try_variant_get(v, path, spark_type)


def text_fields(text, fields: list[str]) -> Column:
    """Top-level fields of a JSON object as text (numbers in their JSON spelling).

    Returns a struct of strings; absent or null fields are null.
    """
    schema = "struct<" + ",".join(f"`{f}`: string" for f in fields) + ">"
    return F.from_json(_col(text), schema, {"mode": "PERMISSIVE"})


def as_spelt(text, field: str, value: Column) -> Column:
    """The value of a field as text; a number as the JSON text spells it (``1.50``, ``1e3``), which parsing loses."""
    number = value.try_cast("double")
    spelt = F.regexp_extract(_col(text), rf'"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    # A field of the same name further inside has another value, or the same one.
    return F.when(number.isNotNull() & (spelt.try_cast("double") == number), spelt).otherwise(value)
