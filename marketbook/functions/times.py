"""Epoch arithmetic and ISO timestamp handling, always in UTC."""

from datetime import datetime, timedelta, timezone

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

# Timestamp range supported by both the data files and Python, in epoch seconds: the years 1900 to 9999.
FIRST_SECOND = -2208988800
LAST_SECOND = 253402300799

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}(?::[0-9]{2}){0,2}"
_TIMEZONE_PATTERN = "Z|[+-][0-9]{2}(?::?[0-9]{2})?"


def timestamp_literal(dt: datetime) -> str:
    """Convert a Python datetime to a constant SQL timestamp. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    micros = (aware_dt - datetime.fromtimestamp(0, timezone.utc)) // timedelta(
        microseconds=1
    )
    return f"timestamp_micros({micros})"


def to_timestamp(seconds: str) -> str:
    """Convert epoch seconds to a timestamp, returning null outside the supported range."""
    return f"timestamp_seconds(IF({seconds} BETWEEN {FIRST_SECOND} AND {LAST_SECOND}, {seconds}, NULL))"


def market_time(kiloseconds: str) -> str:
    """Convert a market's listing or end time, stored in thousands of epoch seconds, to a timestamp."""
    return to_timestamp(f"try_multiply({kiloseconds}, 1000)")


def period_number(seconds: str, period_seconds: int = SECONDS_PER_DAY) -> str:
    """Bucket epoch seconds into periods of `period_seconds` (UTC days by default) and return the period index."""
    return f"floor({seconds} / {period_seconds})"


def utc_date(timestamp: str) -> str:
    """Convert a timestamp to a UTC date."""
    return f"date_from_unix_date(int({period_number(f'unix_seconds({timestamp})')}))"


def epoch_date(seconds: str) -> str:
    """Convert epoch seconds to a UTC date."""
    return utc_date(to_timestamp(seconds))


def format_utc_timestamp(timestamp: str) -> str:
    """Format a timestamp as `YYYY-MM-DD HH:MM:SS UTC`."""
    timestamp_ntz = f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_seconds({timestamp}) * INTERVAL '1' SECOND"
    return f"concat(string({timestamp_ntz}), ' UTC')"


def parse_strict_iso_seconds(text: str) -> str:
    """Parse a valid timestamp in the exact format `YYYY-MM-DDTHH:MM:SSZ` to epoch seconds."""
    pattern = rf"^{_DATE_PATTERN}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z\z"
    return f"IF({text} RLIKE r'{pattern}', unix_seconds(try_cast({text} AS timestamp_ltz)), NULL)"


def parse_iso_seconds(text: str) -> str:
    """Parse an ISO date or timestamp to whole epoch seconds. The time zone defaults to UTC."""
    pattern = rf"r'^{_DATE_PATTERN}(?:[T ]({_TIME_PATTERN})(?:[.,][0-9]+)?({_TIMEZONE_PATTERN})?)?\z'"
    time_part, zone = (
        f"regexp_extract({text}, {pattern}, {group})" for group in (1, 2)
    )
    normalized = f"""concat(left({text}, 10), 'T', {time_part}, substr('00:00:00', length({time_part}) + 1),
                          IF({zone} = '', 'Z', {zone}))"""
    return f"IF({text} RLIKE {pattern}, unix_seconds(try_cast({normalized} AS timestamp_ltz)), NULL)"


def millis_to_seconds(millis: str) -> str:
    """Convert non-negative milliseconds to seconds, rounding half to even with exact integer arithmetic."""
    return (
        f"({millis} DIV 1000 + IF({millis} % 1000 + {millis} DIV 1000 % 2 > 500, 1, 0))"
    )
