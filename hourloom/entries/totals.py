"""Pre-aggregate entries before joining them to lookups.

Once the lookups are too large to broadcast, each join shuffles its input. Reports that only need
totals can join the aggregates instead, which have far fewer rows and no skew by person or project.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from hourloom.functions.numbers import to_hour_hundredths, to_money


def sum_entries(
    facts_df: DataFrame, *group_cols: str, per: Callable[[str], Column] | None = None
) -> DataFrame:
    """Aggregate entries by `group_cols` and, if `per` is given, by period, with `date` set to the period start.

    Duration and amount columns keep their names, so the result can replace facts wherever they are only
    summed. `entries` is the entry count, and `hour_hundredths` is the sum of per-entry rounded hours.
    """
    period_cols = [per("date").alias("date")] if per else []
    return facts_df.groupBy(*group_cols, *period_cols).agg(
        count("*").alias("entries"),
        F.sum("duration_seconds").alias("duration_seconds"),
        F.sum(to_hour_hundredths("duration_seconds")).alias("hour_hundredths"),
        F.sum(to_money("billable_amount")).alias("billable_amount"),
    )
