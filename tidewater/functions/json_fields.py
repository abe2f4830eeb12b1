"""Strict parsing of JSON text lines with Spark's variant type.

Spark's JSON parsers stop after the first value and ignore what follows, so a line such as
``{"a": 1} x`` would pass as valid. A line is exactly one JSON value if it parses both as the
only element of an array and as the only field of an object: text after the value would have
to close the one or the other, and cannot close both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions._cols import as_col


def json_fields(line, strings=(), texts=(), string_lists=()) -> Column:
    """A struct describing one JSON line.

    ``valid``: the line is exactly one JSON value, with JSON white space around it allowed.
    Values nested more than 1,000 levels deep do not count as valid, nor do objects that
    repeat a key, unless the session sets ``spark.sql.variant.allowDuplicateKeys``.
    ``is_object``: that value is an object. ``keys``: its top-level keys, ascending (null
    unless an object). For each name in ``strings``: the field's value when it is a JSON
    string, else null. For each name in ``texts``: the field's value as compact JSON text
    (``31``, ``"31"``, ``null``), null when absent. For each name in ``string_lists``: when
    the field is an array, its elements with non-string elements as null (so positions are
    kept), else null.
    """
    line = as_col(line)
    as_field = F.try_parse_json(F.concat(F.lit('{"v":'), line, F.lit("}")))
    as_element = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    valid = as_field.isNotNull() & as_element.isNotNull()
    value = F.when(valid, F.try_variant_get(as_field, "$.v", "variant"))
    is_object = F.coalesce(kind(value).startswith("OBJECT"), F.lit(False))
    fields = [valid.alias("valid"), is_object.alias("is_object"),
              F.when(is_object, F.array_sort(F.array_distinct(F.json_object_keys(line)))).alias("keys")]
    field = lambda name: F.when(is_object, F.try_variant_get(value, f'$["{name}"]', "variant"))
    fields += [string_of(field(name)).alias(name) for name in strings]
    for name in texts:
        number = kind(field(name)).rlike("^(DECIMAL|DOUBLE)")  # as written, not as a variant keeps it
        fields.append(F.when(number, F.get_json_object(line, f"$['{name}']")).otherwise(F.to_json(field(name))).alias(f"{name}__json"))
    for name in string_lists:
        elements = F.when(kind(field(name)).startswith("ARRAY"), field(name).try_cast("array<variant>"))
        fields.append(F.transform(elements, string_of).alias(name))
    return F.struct(*fields)


def kind(value: Column) -> Column:
    """The type of a variant, as ``STRING``, ``BIGINT``, ``ARRAY<...>`` and so on."""
    return F.schema_of_variant(value)


def string_of(value: Column) -> Column:
    """A variant's text if it is a string, else null."""
    return F.when(kind(value) == "STRING", F.try_variant_get(value, "$", "string"))


def integral_from_json(text, bits: int = 64) -> Column:
    """An integral JSON number (digits with an optional minus sign, no fraction or
    exponent) that fits a signed integer of ``bits`` bits, else null."""
    c = as_col(text)
    target = "bigint" if bits == 64 else "int"
    return F.when(c.rlike(r"\A-?[0-9]+\z"), c.try_cast(target))


def simple_upper(text) -> Column:
    """Upper-case each character with the one-to-one (simple) Unicode mapping, as
    ``java.lang.Character.toUpperCase(int)`` does: ``ß`` and ligatures such as ``ﬁ``
    stay, since their upper case is several characters. ASCII characters use the
    built-in ``upper``; others go through the built-in ``reflect``."""
    chars = F.regexp_extract_all(as_col(text), F.lit(r"(?s)."), 0)

    def one(ch):
        code = F.ascii(ch)
        mapped = F.reflect(F.lit("java.lang.Character"), F.lit("toString"),
                           F.reflect(F.lit("java.lang.Character"), F.lit("toUpperCase"), code).cast("int"))
        return F.when(code < 128, F.upper(ch)).otherwise(mapped)

    return F.array_join(F.transform(chars, one), "")
