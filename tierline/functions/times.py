"""Timestamp and week helpers. Timestamps are UTC ``TIMESTAMP_NTZ`` in any session time zone."""

import re

_FRACTION = r"^(\.\d{1,6})?\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def is_valid_time(ts_str: str) -> str:
    """Check for a valid timestamp in exactly ``yyyy-MM-dd HH:mm:ss`` format. Never returns null.

    A cast alone would also accept padding, signs, short fields, a "T", fractional seconds and time
    zones. Checking the length and four bytes rules these out at under half the cost of a regex.
    """

    def get_byte(pos: int) -> str:
        return f"substring(binary({ts_str}), {pos}, 1)"

    checks = (
        f"octet_length({ts_str}) = 19",
        *(
            f"{get_byte(pos)} = binary('{sep}')"
            for pos, sep in ((5, "-"), (11, " "), (17, ":"))
        ),
        f"{get_byte(19)} >= binary('0') AND {get_byte(19)} <= binary('9')",
        f"NOT startswith({ts_str}, '0000')",
        f"{to_time(ts_str)} IS NOT NULL",
    )
    return "(" + " AND ".join(checks) + ")"


def is_valid_precise_time(ts_str: str) -> str:
    """Check for a valid timestamp with optional fractional seconds of one to six digits."""
    whole_seconds = f"substring({ts_str}, 1, 19)"
    return f"({is_valid_time(whole_seconds)} AND substring({ts_str}, 20) RLIKE r'{_FRACTION}')"


def to_time(ts_str: str) -> str:
    """Cast a validated string to a timestamp."""
    return f"try_cast({ts_str} AS timestamp_ntz)"


def parse_time(ts_str: str, pattern: str) -> str:
    """Parse a timestamp with a Spark datetime pattern, returning null on failure.

    Values with a time zone or offset are converted to UTC; all others are assumed to be UTC.
    """
    if not re.search("[XxZzVO]", re.sub("'[^']*'", "", pattern)):
        ts_str = f"({ts_str} || ' Z')"
        pattern = f"{pattern} X"
    escaped_pattern = pattern.replace("\\", "\\\\").replace("'", "\\'")
    micros = f"unix_micros(try_to_timestamp({ts_str}, '{escaped_pattern}'))"
    return f"({_EPOCH} + {micros} * INTERVAL 1 MICROSECOND)"


def format_time(timestamp: str) -> str:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return f"substring(string({timestamp}), 1, 19)"


def normalize_time_text(ts_str: str, pattern: str | None) -> str:
    """Convert a timestamp string to the standard format if ``pattern`` is given and matches."""
    if pattern is None:
        return ts_str
    return f"coalesce({format_time(parse_time(ts_str, pattern))}, {ts_str})"


def from_epoch_seconds(seconds: str) -> str:
    """Convert Unix epoch seconds to a timestamp."""
    return f"({_EPOCH} + {seconds} * INTERVAL 1 SECOND)"


def truncate_to_week(timestamp: str) -> str:
    """Return the Monday on or before a timestamp, date or valid timestamp string."""
    return f"trunc(try_cast({timestamp} AS date), 'week')"


def to_month_key(date: str) -> str:
    """Convert a date to an integer ``yyyyMM`` key, such as 202503."""
    return f"(year({date}) * 100 + month({date}))"
