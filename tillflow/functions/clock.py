"""Column expressions for timestamps without a time zone (TIMESTAMP_NTZ).

Invoice and send times have no time zone. Spark's `to_timestamp`, `date_trunc` and `timestampdiff`
convert through the session time zone and shift times in a daylight saving gap, so they are avoided.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Format of the invoice timestamp in exports.
INVOICE_DATE_FORMAT = "M/d/yyyy H:mm"
_INVOICE_DATE_PATTERN = r"\A\d\d?/\d\d?/(?!0000)\d{4} \d\d?:\d\d\z"


def parse_invoice_date(column: str = "invoice_date") -> Column:
    """Parse a string column as TIMESTAMP_NTZ; null if invalid or not in the exact export format."""
    year_and_time = f"substring_index({column}, '/', -1)"
    return F.expr(
        f"""CASE WHEN {column} RLIKE r'{_INVOICE_DATE_PATTERN}' THEN try_make_timestamp_ntz(
            int(substr({year_and_time}, 1, 4)),
            int(substring_index({column}, '/', 1)),
            int(substring_index(substring_index({column}, '/', 2), '/', -1)),
            int(substring_index(substr({year_and_time}, 6, 2), ':', 1)),
            int(substring_index({column}, ':', -1)),
            0
        ) END"""
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return F.expr(_timestamp_sql(timestamp))


def to_utc_timestamp_ntz(timestamp_col: str) -> Column:
    """Convert a timestamp column to TIMESTAMP_NTZ in UTC."""
    epoch = _timestamp_sql(datetime(1970, 1, 1))
    microsecond = _interval_sql(timedelta.resolution)
    return F.expr(f"{epoch} + {microsecond} * unix_micros({timestamp_col})")


def interval_literal(duration: timedelta) -> Column:
    """Return an interval literal."""
    return F.expr(_interval_sql(duration))


def minutes_between(start_col: str, end_col: str) -> Column:
    """Return the number of whole minutes from `start_col` to `end_col`."""
    return F.expr(f"({end_col} - {start_col}) DIV INTERVAL 1 MINUTE")


def time_bucket_index(
    timestamp_col: str, duration: timedelta, *, offset: timedelta = timedelta(0)
) -> Column:
    """Return the bucket index of a timestamp shifted forward by `offset`.

    Buckets are `duration` long and are counted from Monday 0001-01-01.
    """
    elapsed = (
        f"{timestamp_col} - {_timestamp_sql(datetime.min)} + {_interval_sql(offset)}"
    )
    return F.expr(f"({elapsed}) DIV {_interval_sql(duration)}")


def time_bucket_start(timestamp_col: str, duration: timedelta) -> Column:
    """Return the start of the time bucket that contains a timestamp."""
    return timestamp_ntz_literal(datetime.min) + interval_literal(
        duration
    ) * time_bucket_index(timestamp_col, duration)


def truncate_to_day(timestamp_col: str) -> Column:
    """Return the calendar date of a timestamp."""
    return F.to_date(timestamp_col)


def truncate_to_month(timestamp_col: str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(F.to_date(timestamp_col), "month")


def _timestamp_sql(timestamp: datetime) -> str:
    return f"TIMESTAMP_NTZ '{timestamp.isoformat()}'"


def _interval_sql(duration: timedelta) -> str:
    return f"INTERVAL {duration // timedelta.resolution} MICROSECONDS"
