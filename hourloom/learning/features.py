"""Features that several models share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, lit, log, lower, regexp_extract_all


def words(text: Column | str) -> Column:
    """Tokenize the full text into distinct lowercase alphanumeric tokens."""
    return array_distinct(
        regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))
