"""Read a folder of JSON Lines files as a table with an inferred schema."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    contains,
    desc,
    from_json,
    length,
    lit,
    lower,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from airtally.operators.json_objects import (
    STRICT_JSON_OPTIONS,
    infer_column_types,
    extract_unknown_fields,
)
from airtally.operators.messages import MESSAGE_FIELDS, parse_messages
from airtally.sources.text_files import read_lines

MAX_COLUMNS = 100
OVERFLOW_COLUMN = "other_keys"


def read_json_archive(spark: SparkSession, folder: str, query: str = "") -> DataFrame:
    """Return one record per non-blank line, with columns for its top-level keys.

    A line that is not exactly one JSON object yields an all-null record. The eight message fields are
    always present as strings, since gateways quote numbers inconsistently. Other keys are typed by
    ``infer_column_types``; nested values are variants, accessed as in ``relay:hops[0]::int``. A key that
    differs from an earlier one only in case gets a numeric suffix, as in ``ChargeFee_2``.

    The number of keys is unbounded, so only ``MAX_COLUMNS`` become columns: those referenced in ``query``
    first, then the most frequent. The rest are stored as strings in the ``other_keys`` map.

    ``spark.read.json`` is unsuitable because it fails if any line repeats a key or varies its case.
    """
    lines = read_lines(spark, folder).filter(r"line_text RLIKE r'[^ \t]'")
    is_referenced = contains(lower(lit(query.replace("``", "`"))), lower("field"))
    # Short keys can match substrings of unrelated words in the query, so prefer longer matches.
    sort_order = (
        when(is_referenced, length("field")).desc_nulls_last(),
        desc("lines"),
        "field",
    )
    inferred_types = infer_column_types(lines).filter(
        ~col("field").isin(*MESSAGE_FIELDS)
    )
    extra_fields = dict(
        sorted(
            inferred_types.orderBy(*sort_order)
            .limit(MAX_COLUMNS)
            .select("field", "sql_type")
            .collect()
        )
    )

    records = parse_messages(lines, "line_text")
    if extra_fields:
        # Parse extra fields separately so that queries using only the message fields can prune this step.
        raw_values = when(
            col("is_object"),
            from_json(
                "line_text", _build_string_schema(extra_fields), STRICT_JSON_OPTIONS
            ),
        )
        records = records.withColumn(
            "others",
            raw_values.cast(
                _build_string_schema(f"_{i}" for i in range(len(extra_fields)))
            ),
        )
    cast_exprs = [
        _build_cast_expr(f"others._{i}", sql_type)
        for i, sql_type in enumerate(extra_fields.values())
    ]
    names = [*MESSAGE_FIELDS, *extra_fields]
    records = records.withColumn(
        "rest", when(col("is_object"), extract_unknown_fields("line_text", names))
    )
    return records.selectExpr(*MESSAGE_FIELDS.values(), *cast_exprs, "rest").toDF(
        *_unique_names([*names, OVERFLOW_COLUMN])
    )


def _build_string_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _build_cast_expr(column: str, sql_type: str) -> str:
    return (
        f"try_parse_json({column})"
        if sql_type == "variant"
        else f"try_cast({column} AS {sql_type})"
    )


def _unique_names(keys: Iterable[str]) -> Iterator[str]:
    """Yield a unique column name for each key, comparing case-insensitively as SQL does."""
    seen = set()
    for key in keys:
        name, suffix = key, 1
        while name.lower() in seen:
            suffix += 1
            name = f"{key}_{suffix}"
        seen.add(name.lower())
        yield name
