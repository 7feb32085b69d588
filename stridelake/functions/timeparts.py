"""Wall-clock and calendar arithmetic that does not depend on the session zone.

Activity start times are wall-clock values (``timestamp_ntz``); calendar
events carry instants (``timestamp``). Conversions between the two go through
explicit zones so results are the same under any ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def wall_clock_sql(instant: str, tz: str) -> str:
    """Wall-clock time in zone ``tz`` of the instant column ``instant`` (SQL)."""
    utc_wall = f"timestampadd(MICROSECOND, unix_micros({instant}), TIMESTAMP_NTZ'1970-01-01 00:00:00')"
    return f"convert_timezone('UTC', '{tz}', {utc_wall})"


def year_end(year: Column) -> Column:
    return F.make_date(year, F.lit(12), F.lit(31))


def days_in_year(year: Column) -> Column:
    return F.dayofyear(year_end(year))


def parse_local_start(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as wall-clock time; bad text fails the job."""
    return F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd HH:mm:ss"))
