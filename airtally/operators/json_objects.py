"""Strict parsing of strings that must each contain exactly one JSON object.

``from_json`` stops at the first object's closing brace and ignores trailing content, such as a
second concatenated message. To detect this, a sentinel key is inserted before the string's last
brace. The parser only reaches the sentinel if that brace closes the first object.
"""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    concat,
    expr,
    from_json,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    size,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import MapType, StringType, StructField, StructType

from airtally.functions.numbers import ratio
from airtally.operators.common import sum_by_keys, with_columns_no_pushdown
from airtally.workspace import checkpoint_dataframe

# Reader options for standard-compliant JSON: no extensions and no limit on value length.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}

# Internal keys chosen not to collide with message keys.
_SENTINEL_KEY = "fence_7f3a9c"
_CORRUPT_RECORD_COLUMN = "broken_7f3a9c"

_WHITESPACE = r"[ \t\r\n]*+"
_PLAIN_TEXT_VALUE = r'": ?"\w[\w .-]*+"'
_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Matches the start of a number with too many digits, or too large an exponent, to round-trip through a double.
_EXCEEDS_DOUBLE = r"-?(?:[0-9.]{16}|[0-9.]++[eE][+-]?[0-9]{3})"


def with_json_fields(
    df: DataFrame, json_col: str, field_mapping: Mapping[str, str]
) -> DataFrame:
    """Add ``is_object`` and a string column for each top-level key in ``field_mapping`` (key -> column name)."""
    parsed = _parse(
        _append_sentinel("parsed"),
        [StructField(key, StringType()) for key in [*field_mapping, _SENTINEL_KEY]],
    )
    valid_struct = f"CASE WHEN parsed.{_SENTINEL_KEY} IS NOT NULL AND parsed.{_CORRUPT_RECORD_COLUMN} IS NULL THEN parsed END"
    aliases = ", ".join(
        [*field_mapping.values(), _SENTINEL_KEY, _CORRUPT_RECORD_COLUMN]
    )
    return (
        df.withColumn("parsed", _quote_high_precision_numbers(json_col, field_mapping))
        .withColumn("parsed", parsed)
        # As in ``with_columns_no_pushdown``, the generator stops downstream filters from re-parsing the JSON.
        .selectExpr(
            "* EXCEPT (parsed)", f"inline(array({valid_struct})) AS ({aliases})"
        )
        .selectExpr(
            f"* EXCEPT ({aliases})",
            f"{_SENTINEL_KEY} IS NOT NULL AS is_object",
            *field_mapping.values(),
        )
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Count the lines and files in which each top-level key occurs with each JSON type."""
    normalized = lines.groupBy("file_name", _blank_string_values("line_text")).count()
    per_file = sum_by_keys(
        _explode_typed_keys(normalized, "file_name", "count"),
        ["key", "json_type", "file_name"],
        "count",
    )
    counts = checkpoint_dataframe(
        per_file.groupBy("key", "json_type").agg(
            expr("sum(count) AS lines"),
            expr("count(*) AS files"),
            expr("min(file_name) AS first_file"),
        )
    )
    # Every object contains the sentinel key, so its count gives the object total without another pass.
    object_count = (
        counts.filter(col("key") == _SENTINEL_KEY).agg(F.sum("lines")).scalar()
    )
    return (
        counts.filter(col("key") != _SENTINEL_KEY)
        .withColumn("objects", object_count)
        .withColumn("share", ratio("lines", "objects"))
        .selectExpr(
            "substr(key, 2) AS field",
            "json_type",
            "lines",
            "share",
            "files",
            "first_file",
        )
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer a SQL type for each top-level key and count its ``lines``. Incompatible types fall back to string."""
    sql_type = """
        CASE WHEN json_type IN ('object', 'array') THEN 'variant'
             WHEN json_type != 'number' THEN nullif(json_type, 'null')
             WHEN value RLIKE '^-?[0-9]{1,18}$' THEN 'bigint'
             WHEN value RLIKE '^-?[0-9]+$' THEN 'string'
             ELSE 'double'
        END"""
    return (
        _explode_typed_keys(
            lines.groupBy(_blank_string_values("line_text")).count(), "count"
        )
        .filter(col("key") != _SENTINEL_KEY)
        .groupBy(expr("substr(key, 2) AS field"))
        .agg(
            expr(f"sort_array(collect_set({sql_type})) AS types"),
            expr("sum(count) AS lines"),
        )
        .selectExpr(
            "field",
            "lines",
            """CASE WHEN size(types) = 1 THEN types[0]
                    WHEN types = array('bigint', 'double') THEN 'double'
                    ELSE 'string'
               END AS sql_type""",
        )
    )


def extract_unknown_fields(json_col: str, known_keys: Collection[str]) -> Column:
    """Return a string map of the top-level fields not in ``known_keys``. Duplicate keys keep their last value."""

    def deduplicate_unknown_fields(json_map: Column) -> Column:
        def filter_entries(keys: Column, has_duplicates: Column) -> Column:
            def should_keep(entry: Column, index: Column) -> Column:
                is_superseded = has_duplicates & array_contains(
                    F.slice(keys, index + 2, size(keys)), entry["key"]
                )
                return ~entry["key"].isin(*known_keys) & ~is_superseded

            return map_from_entries(F.filter(map_entries(json_map), should_keep))

        all_keys = map_keys(json_map)
        return zip_with(
            array(all_keys),
            array(size(array_distinct(all_keys)) < size(json_map)),
            filter_entries,
        )[0]

    # The single-element arrays only exist so that each expression is evaluated once.
    parsed = from_json(
        json_col, MapType(StringType(), StringType()), STRICT_JSON_OPTIONS
    )
    return transform(array(parsed), deduplicate_unknown_fields)[0]


def _quote_high_precision_numbers(json_col: str, keys: Iterable[str]) -> Column:
    """Quote numeric values of the given keys where the JSON parser would otherwise lose precision."""
    key_pattern = rf'[{{,]{_WHITESPACE}"(?:{"|".join(map(_build_key_pattern, keys))})"{_WHITESPACE}:{_WHITESPACE}'
    quoted = regexp_replace(
        json_col,
        rf"({key_pattern})(?={_EXCEEDS_DOUBLE})({_NUMBER})(?={_WHITESPACE}[,}}])",
        '$1"$2"',
    )
    return when(
        col(json_col).rlike(f":{_WHITESPACE}{_EXCEEDS_DOUBLE}"), quoted
    ).otherwise(col(json_col))


def _build_key_pattern(key: str) -> str:
    """Build a regex for an ASCII alphanumeric key, allowing any character to be a Unicode escape."""
    return "".join(
        rf"(?:{character}|\\u(?i:{ord(character):04x}))" for character in key
    )


def _explode_typed_keys(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each object into one row per distinct top-level ``key``, with its last ``value`` and ``json_type``.

    Values are parsed as strings, which makes "1" and 1 indistinguishable. Every JSON string, including
    keys, is therefore prefixed with ``s`` so that a value's first character identifies its type.
    """
    prefixed = lines.withColumn("text", regexp_replace("line_text", _STRING, '"s$1'))
    wrapped = concat(lit('{"object":'), _append_sentinel("text"), lit("}"))
    parsed = _parse(
        wrapped, [StructField("object", MapType(StringType(), StringType()))]
    )
    return (
        with_columns_no_pushdown(prefixed, parsed=parsed)
        .filter(
            f"parsed.{_CORRUPT_RECORD_COLUMN} IS NULL AND map_contains_key(parsed.object, '{_SENTINEL_KEY}')"
        )
        .selectExpr(
            *passthrough_cols, "parsed.object", "map_keys(parsed.object) AS keys"
        )
        .selectExpr("*", "size(array_distinct(keys)) = size(keys) AS all_distinct")
        .selectExpr("*", "posexplode(object) AS (place, key, value)")
        .filter(
            "all_distinct OR NOT array_contains(slice(keys, place + 2, size(keys)), key)"
        )
        .selectExpr(
            *passthrough_cols,
            "key",
            "value",
            """CASE left(coalesce(value, 'null'), 1)
                   WHEN 's' THEN 'string' WHEN 'n' THEN 'null' WHEN '{' THEN 'object' WHEN '[' THEN 'array'
                   WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number'
               END AS json_type""",
        )
    )


def _blank_string_values(json_col: str) -> Column:
    """Blank out plain string values so most lines become identical, preserving keys, types and syntax errors."""
    return regexp_replace(json_col, _PLAIN_TEXT_VALUE, '":""').alias(json_col)


def _append_sentinel(json_col: str) -> Column:
    """Append the sentinel as the last key, or return null if the string does not end in a closing brace."""
    sentinel_suffix = f'"{_SENTINEL_KEY}":""}}'
    all_but_last_byte = (
        f"string(substr(binary({json_col}), 1, octet_length({json_col}) - 1))"
    )
    return expr(rf"""
        CASE WHEN {json_col} RLIKE r'^{_WHITESPACE}\{{{_WHITESPACE}\}}{_WHITESPACE}\z' THEN '{{{sentinel_suffix}'
             WHEN endswith({json_col}, '}}') THEN concat({all_but_last_byte}, ',{sentinel_suffix}')
             WHEN {json_col} RLIKE r'\}}{_WHITESPACE}\z' THEN regexp_replace({json_col}, r'\}}{_WHITESPACE}\z', ',{sentinel_suffix}')
        END
        """)


def _parse(json_text: Column, fields: list[StructField]) -> Column:
    """Parse JSON into a struct of ``fields`` plus a trailing corrupt record field that is null on success."""
    schema = StructType([*fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())])
    return from_json(
        json_text,
        schema,
        STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )
