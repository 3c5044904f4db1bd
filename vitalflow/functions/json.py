"""JSON column expressions.

A message body is accepted only when it is valid UTF-8 holding exactly one
strict JSON object: double-quoted names and strings, no NaN, no comments, no
trailing commas and nothing but white space after the closing brace.

Names may not repeat within an object, at any level.

Every object is parsed twice by the JVM JSON reader, once into a
``map<string,string>`` that keeps each top-level value's text (strings
unescaped, numbers as written, nested values as JSON text, keys in body
order) and once into a ``map<string,variant>`` that tells each value's JSON
kind. The reader renders numbers anew (``1.50`` as ``1.5``), so for the first parse they are
put in marked quotes, which are taken off again. Spark's reader stops after the first
complete value, so a separate, linear check rejects anything after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reader options that turn off every leniency of Spark's JSON reader.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# JSON kinds of a value, as reported by kind_named().
STRING, NUMBER, BOOLEAN, NULL, OBJECT, ARRAY = "string", "number", "boolean", "null", "object", "array"
SCALAR_KINDS = (STRING, NUMBER, BOOLEAN)

# A JSON string literal, written without nested repetition so that long
# strings do not recurse in the regex engine.
_STRING_LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Marks numbers; not a character, so texts shouldn't have it. In those that do, numbers are rendered anew.
_MARK = "\uFDD0"
_ESCAPED_MARK = "\\\\u[fF][dD][dD]0"
_JSON_WS = "[ \\t\\r\\n]*"


def utf8_text(body: Column) -> Column:
    """Binary body as text, or null when the bytes are not valid UTF-8."""
    text = body.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def is_single_object(text: Column) -> Column:
    """True when nothing but JSON white space follows the first top-level value
    and that value is an object.

    String literals are blanked first. An object without others in it has just its own
    brackets then; in any other the brackets must return to depth zero exactly once, at their end.
    """
    blanked = F.regexp_replace(text, _STRING_LITERAL, '""')
    flat = blanked.rlike("^" + _JSON_WS + r"\{[^\[\]{}]*+\}" + _JSON_WS + "$")
    shape = blanked.rlike("^" + _JSON_WS + r"\{[\s\S]*\}" + _JSON_WS + "$")
    closed = F.aggregate(
        F.split(F.regexp_replace(blanked, r"[^\[\]{}]++", ""), ""),
        F.struct(F.lit(0).alias("d"), F.lit(0).alias("z")),
        lambda acc, c: F.struct(
            (acc["d"] + F.when(c.isin("{", "["), 1).otherwise(-1)).alias("d"),
            (acc["z"] + F.when(acc["d"] + F.when(c.isin("{", "["), 1).otherwise(-1) == 0, 1).otherwise(0)).alias("z"),
        ),
        lambda acc: (acc["z"] == 1) & (acc["d"] == 0),
    )
    return F.when(flat, True).otherwise(shape & closed)


def kind_named(schema: Column) -> Column:
    """JSON kind of a value whose variant schema has this name; null for none (an absent field)."""
    return (
        F.when(schema.isNull(), F.lit(None).cast("string"))
        .when(schema == "STRING", F.lit(STRING))
        .when(schema == "BOOLEAN", F.lit(BOOLEAN))
        .when(schema == "VOID", F.lit(NULL))
        .when(schema.startswith("OBJECT"), F.lit(OBJECT))
        .when(schema.startswith("ARRAY"), F.lit(ARRAY))
        .otherwise(F.lit(NUMBER))
    )


def numbers_quoted(text: Column) -> Column:
    """JSON text with each number as a string between two marks."""
    marked = F.regexp_replace(text, f"({_STRING_LITERAL})|(-?[0-9][0-9.eE+-]*+)", f'$1"{_MARK}$2{_MARK}"')
    has_marks = text.contains(_MARK) | (text.contains("\\u") & text.rlike(_ESCAPED_MARK))
    # A string is followed by an empty pair of marks, which goes again.
    return F.when(has_marks, text).otherwise(F.replace(marked, F.lit(f'"{_MARK}{_MARK}"'), F.lit("")))


def numbers_plain(value: Column, kind: Column) -> Column:
    """Text of a value of ``numbers_quoted`` text, its numbers as they were."""
    nested = F.regexp_replace(value, f'"{_MARK}([^"{_MARK}]*+){_MARK}"', "$1")
    return F.when(kind == NUMBER, F.replace(value, F.lit(_MARK), F.lit(""))).when(kind.isin(OBJECT, ARRAY), nested).otherwise(value)


def object_texts(text: Column) -> Column:
    """Top-level entries of a JSON object as ``map<key, value text>`` in body order."""
    return F.from_json(text, "map<string,string>", STRICT_JSON_OPTIONS)


def object_kinds(text: Column) -> Column:
    """Top-level entries of a JSON object as ``map<key, JSON kind>``."""
    values = F.from_json(text, "map<string,variant>", STRICT_JSON_OPTIONS)
    schemas = F.transform_values(values, lambda _k, v: F.schema_of_variant(v))
    return F.transform_values(schemas, lambda _k, schema: kind_named(schema))


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as column ``name``, computed exactly once per row.

    The optimizer inlines a projected expression into every later use
    and pushes filters below it, which would repeat an expensive parse many
    times per row. A one-element ``explode`` is a generator: later filters
    and projections read its output column instead of re-evaluating it.
    The value has a projection of its own, which computes repeated parts once; a generator would not.
    """
    once = f"_{name}_once"
    return df.withColumn(once, value).select("*", F.explode(F.array(once)).alias(name)).drop(once)


def with_parsed_object(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the strict-object parse of column ``text``, as
    ``struct<ok boolean, texts map<string,string>, kinds map<string,string>>``.

    ``ok`` is false (never null) when the text is null or not one strict
    object, and then both maps are null. The text is parsed once per row.
    """
    parts = F.struct(
        object_texts(numbers_quoted(F.col(text))).alias("texts"),
        object_kinds(F.col(text)).alias("kinds"),
        is_single_object(F.col(text)).alias("single"),
    )
    tmp = f"_{name}_parts"
    staged = with_column_once(df, tmp, parts)
    p = F.col(tmp)
    unique = F.size(p["kinds"]) == F.size(F.array_distinct(F.map_keys(p["kinds"])))
    ok = F.coalesce(p["texts"].isNotNull() & p["kinds"].isNotNull() & p["single"] & unique, F.lit(False))
    texts = F.map_zip_with(p["texts"], p["kinds"], lambda _k, value, kind: numbers_plain(value, kind))
    parsed = F.struct(ok.alias("ok"), F.when(ok, texts).alias("texts"), F.when(ok, p["kinds"]).alias("kinds"))
    return with_column_once(staged, name, parsed).drop(tmp)


def field_kind(parsed: Column, name: str) -> Column:
    """JSON kind of a top-level field; null when the field is absent."""
    return F.try_element_at(parsed["kinds"], F.lit(name))


def field_raw(parsed: Column, name: str) -> Column:
    """Text of a top-level field whatever its kind (null for JSON null or absent)."""
    return F.try_element_at(parsed["texts"], F.lit(name))


def field_text(parsed: Column, name: str, kinds=SCALAR_KINDS) -> Column:
    """Text of a top-level field when its kind is one of ``kinds``, else null.

    With the default, strings come back unescaped, numbers as written and
    booleans as ``true``/``false``; objects, arrays, JSON null and absent
    fields give null.
    """
    return F.when(field_kind(parsed, name).isin(*kinds), field_raw(parsed, name))


def json_string_literal(value: Column) -> Column:
    """Quote and escape a string as a JSON string literal (null stays null)."""
    wrapped = F.to_json(F.array(value))
    return F.when(value.isNotNull(), wrapped.substr(F.lit(2), F.length(wrapped) - F.lit(2)))


def entry_json(key: Column, text: Column, kind: Column) -> Column:
    """One ``"key": value`` pair of a JSON object, the value rebuilt from its text and kind."""
    value = (
        F.when(text.isNull() | (kind == NULL), F.lit("null"))
        .when(kind == STRING, json_string_literal(text))
        .otherwise(text)
    )
    return F.concat(json_string_literal(key), F.lit(":"), value)


def object_json(entries: Column) -> Column:
    """Join an array of ``"key": value`` strings into a JSON object."""
    return F.concat(F.lit("{"), F.array_join(entries, ","), F.lit("}"))


def to_json_keep_nulls(struct_col: Column) -> Column:
    """Serialise a struct as a JSON object that writes null fields as JSON null."""
    return F.to_json(struct_col, {"ignoreNullFields": "false"})


def with_scalar_fields(df: DataFrame, text: str, names: list[str], name: str) -> DataFrame:
    """Add ``name``: a struct of the named top-level fields of the JSON object
    in column ``text``, each the text of a string, number or boolean value and
    null for objects, arrays, JSON null or absent fields. Fields not named are
    skipped by the reader, and the text is parsed once per row."""
    texts = F.from_json(numbers_quoted(F.col(text)), ", ".join(f"`{n}` string" for n in names), STRICT_JSON_OPTIONS)
    values = F.from_json(F.col(text), ", ".join(f"`{n}` variant" for n in names), STRICT_JSON_OPTIONS)
    parts, scalars = f"_{name}_parts", f"_{name}_scalars"
    staged = with_column_once(df, parts, F.struct(texts.alias("t"), values.alias("v")))
    t, v = F.col(parts)["t"], F.col(parts)["v"]
    kinds = F.transform(F.array(*[F.schema_of_variant(v[n]) for n in names]), kind_named)
    plain = F.zip_with(F.array(*[t[n] for n in names]), kinds, lambda value, kind: F.when(kind.isin(*SCALAR_KINDS), numbers_plain(value, kind)))
    fields = F.struct(*[F.col(scalars)[i].alias(n) for i, n in enumerate(names)])
    return with_column_once(staged, scalars, plain).withColumn(name, fields).drop(parts, scalars)
