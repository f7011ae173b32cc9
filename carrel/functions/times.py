"""Column expressions for timestamps without time zone (TIMESTAMP_NTZ).

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert these timestamps through the
session time zone, which shifts values that fall in a daylight-saving gap. These expressions avoid that.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_format,
    dayofmonth,
    hour,
    lit,
    lpad,
    make_timestamp_ntz,
    minute,
    month,
    second,
    to_date,
    trunc,
    year,
)


def month_start(moment: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(moment), "month")


def minute_start(moment: Column | str) -> Column:
    """Truncate a timestamp to the minute."""
    extractors = (year, month, dayofmonth, hour, minute)
    return make_timestamp_ntz(*(extract(moment) for extract in extractors), lit(0))


def http_date(moment: Column | str) -> Column:
    """Format a UTC timestamp as an HTTP date, such as ``Thu, 01 Feb 2024 09:05:07 GMT``."""
    date_part = date_format(to_date(moment), "EEE, dd MMM yyyy")
    time_parts = (
        lpad(extract(moment).cast("string"), 2, "0")
        for extract in (hour, minute, second)
    )
    return concat(date_part, lit(" "), concat_ws(":", *time_parts), lit(" GMT"))
