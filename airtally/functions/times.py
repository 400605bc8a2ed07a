"""Column functions for wall-clock timestamps.

Message timestamps have no time zone, so these functions use ``timestamp_ntz`` and plain numbers.
They avoid ``date_format``, ``date_trunc`` and ``timestampdiff``, which depend on the session time
zone and would be off by an hour around daylight saving time transitions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Length of the yyyyMMddHHmmssSSS prefix that identifies each reporting bucket.
DAY, HOUR, MINUTE = 8, 10, 12

MINUTES_PER_DAY = 1440
MILLIS_PER_MINUTE = 60_000
MILLIS_PER_HOUR = 60 * MILLIS_PER_MINUTE
MILLIS_PER_DAY = MINUTES_PER_DAY * MILLIS_PER_MINUTE
MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"

# Range-check each field of yyyyMMddHHmmssSSS. The number of days in the month is validated separately.
_DATE_PATTERN = "(?!0000)[0-9]{4}(?:0[1-9]|1[0-2])(?!00)[0-3][0-9]"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]{4}"


def parse_time_digits(text: str) -> Column:
    """Parse the first 17 characters as a bigint; null unless they are ASCII digits matching yyyyMMddHHmmssSSS."""
    return expr(
        f"CASE WHEN {text} RLIKE '^{_DATE_PATTERN}{_TIME_PATTERN}' THEN bigint(left({text}, 17)) END"
    )


def millis_from_digits(digits: str) -> Column:
    """Convert ``parse_time_digits`` output to epoch milliseconds, or null if the day is invalid for the month.

    This runs twice per message, so it uses arithmetic, which is faster than any of Spark's date parsers.
    """
    month, day, hour, minute = (
        f"({digits} div {10**exponent} % 100)" for exponent in (11, 9, 7, 5)
    )
    first_of_month = f"make_date(int({digits} div {10**13}), int({month}), 1)"
    minutes = (
        f"(((unix_date({first_of_month}) + {day} - 1) * 24 + {hour}) * 60 + {minute})"
    )
    return expr(f"""
        CASE WHEN {day} <= 28 OR {day} <= day(last_day({first_of_month}))
             THEN {minutes} * {MILLIS_PER_MINUTE} + {digits} % {10**5}
        END
        """)


def timestamp_from_millis(millis: str) -> Column:
    """Convert epoch milliseconds to a timestamp."""
    return timestamp_from_micros(f"({millis}) * 1000")


def timestamp_from_micros(micros: str | int) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of ``epoch_micros``."""
    return expr(f"{_EPOCH} + {_MICROSECOND} * ({micros})")


def epoch_micros(timestamp: str) -> Column:
    """Convert a timestamp to epoch microseconds without time zone adjustment."""
    return expr(_epoch_micros_sql(timestamp))


def floor_to_interval(timestamp: str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds``."""
    return expr(
        f"{timestamp} - {_MICROSECOND} * pmod({_epoch_micros_sql(timestamp)}, {seconds * MICROS_PER_SECOND})"
    )


def floor_to_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the hour. This is a cheaper grouping key than the formatted hour string."""
    return floor_to_interval(timestamp, 3600)


def bucket_start(bucket: str) -> Column:
    """Return the start timestamp of a valid day, hour or minute bucket."""
    return expr(f"to_timestamp_ntz(rpad({bucket}, {MINUTE}, '0'), 'yyyyMMddHHmm')")


def to_time_bucket(timestamp: str, length: int) -> Column:
    """Return the ``DAY``, ``HOUR`` or ``MINUTE`` bucket for a timestamp or date."""
    return expr(f"left(translate(CAST({timestamp} AS string), '- :', ''), {length})")


def millis_to_time_bucket(millis: str, length: int) -> Column:
    """Return the time bucket for epoch milliseconds. See ``to_time_bucket``."""
    return to_time_bucket(f"{_EPOCH} + {_MICROSECOND} * (({millis}) * 1000)", length)


def _epoch_micros_sql(timestamp: str) -> str:
    return f"(({timestamp} - {_EPOCH}) div {_MICROSECOND})"
