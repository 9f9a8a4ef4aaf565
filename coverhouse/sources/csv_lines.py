"""Strict parsing of raw CSV lines into typed columns.

Spark's CSV reader tolerates some malformed input, such as unclosed quotes. Restores must be exact,
so this parser marks any malformed line as invalid.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

from coverhouse.functions.text import blank_to_null

# Matches a field and its trailing comma, anchored to the end of the previous match. Possessive
# quantifiers give linear time and constant stack depth regardless of field length.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'
_INTEGER_PATTERN = r"\A(-?[0-9]+)(?:\.0)?\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return blank_to_null(when(field.startswith('"'), unquoted).otherwise(field))


def _parse_field(text: Column, dtype: str) -> Column:
    """Parse a field as `dtype`, returning null if it is empty or malformed."""
    if dtype in ("int", "bigint"):
        return regexp_extract(text, _INTEGER_PATTERN, 1).try_cast(dtype)
    if dtype == "date":
        return when(text.rlike(_DATE_PATTERN), text.try_cast(dtype))
    if dtype == "boolean":
        return when(text.isin("True", "False"), text == "True")
    if dtype == "string":
        return text
    raise ValueError(f"No strict text form is defined for {dtype}")


def parse_csv_lines(
    lines: DataFrame, text_column: str, columns: Mapping[str, str]
) -> DataFrame:
    """Parse `text_column` into `columns` and add an `is_valid` flag.

    A valid line has one field per column, each empty or well-formed, and a non-null id in the
    first field. All parsed columns are null for invalid lines.
    """
    fields = regexp_extract_all(concat(text_column, lit(",")), lit(_FIELD_PATTERN), 1)
    raw_columns = {
        f"_{name}": get("_texts", index) for index, name in enumerate(columns)
    }
    conditions = [
        f"size(_fields) = {len(columns)}",
        f"array_join(_fields, ',') = {text_column}",
        f"{next(iter(columns))} IS NOT NULL",
        *[f"(_{name} IS NULL OR {name} IS NOT NULL)" for name in columns],
    ]
    return (
        lines.withColumn("_fields", fields)
        .withColumn("_texts", transform("_fields", _unquote))
        .withColumns(raw_columns)
        .withColumns(
            {
                name: _parse_field(col(f"_{name}"), dtype)
                for name, dtype in columns.items()
            }
        )
        .withColumn("is_valid", expr(" AND ".join(conditions)))
        .selectExpr(
            *lines.columns,
            "is_valid",
            *[f"IF(is_valid, {name}, NULL) AS {name}" for name in columns],
        )
    )
