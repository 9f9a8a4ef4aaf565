"""Text normalization expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, trim, when

from coverhouse.functions import ColumnOrName, as_column


def blank_to_null(text: ColumnOrName) -> Column:
    value = as_column(text)
    return when(value != "", value)


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase text, collapse and trim whitespace, and convert blank strings to null."""
    return blank_to_null(trim(regexp_replace(lower(text), r"[ \t\r\n]+", " ")))
