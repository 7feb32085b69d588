"""Presentation order, applied only where results are written or shown.

Results carry numeric order columns (month 1-12, weekday 0-6 from Monday,
hour 0-23, rank) and sort nowhere inside a job. ``ordered`` sorts each
partition at the sink: shares and distributions by hours descending, grids
by month, weekday and hour, sessions by start. It never shuffles, so a
partitioned writer keeps its layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ORDER = [
    ("athlete_id", False), ("year", False), ("rank", False), ("month", False), ("weekday", False),
    ("hour", False), ("day_of_year", False), ("date", False), ("week_start", False),
    ("start_local", False), ("start_at", False), ("piece_start", False),
]


def ordered(df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Sort each partition for presentation using the order columns present.

    A partitioned writer needs its rows sorted by ``partition_by`` first and
    would sort them again otherwise.
    """
    cols = [F.col(name) for name in partition_by]
    for name, desc in _ORDER:
        if name in df.columns and name not in partition_by:
            cols.append(F.col(name).desc() if desc else F.col(name).asc())
    if "sport" in df.columns and "hours" in df.columns and "month" not in df.columns and "rank" not in df.columns:
        cols.append(F.col("hours").desc())
    if "sport" in df.columns:
        cols.append(F.col("sport").asc())
    if "metric" in df.columns:
        cols.append(F.col("metric").asc())
    return df.sortWithinPartitions(*cols) if cols else df
