"""Strict date parsing and epoch conversions, all independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# The sentinel for unknown birthdays, and the lower bound that earlier birthdays are clamped to.
UNKNOWN_BIRTHDAY = "2038-01-01"
EARLIEST_BIRTHDAY = "1970-01-03"
UNKNOWN_BIRTHDAY_EPOCH = datetime.fromisoformat(
    f"{UNKNOWN_BIRTHDAY}T00:00Z"
).timestamp()

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def readable_date(text: Column) -> Column:
    """Parse ``2024-01-05`` or ``2024-1-5``; return null for other formats and invalid dates."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def receipt_date() -> Column:
    """Return a receipt's anchor date, or null if its date cannot be parsed."""
    return readable_date(F.col("voucher_received_date"))


def midnight_epoch(date_col: Column) -> Column:
    """Convert a date to epoch seconds at midnight UTC."""
    return F.unix_date(date_col).cast("long") * SECONDS_PER_DAY


def readable_time_epoch(text: Column) -> Column:
    """Parse a valid date followed by `` HH:mm:ss`` to epoch seconds; return null otherwise."""
    date_col = F.substring_index(text, " ", 1).try_cast("date")
    hours, minutes, seconds = (
        F.substring(text, pos, 2).try_cast("int") for pos in (-8, -5, -2)
    )
    epoch = midnight_epoch(date_col) + hours * 3600 + minutes * 60 + seconds
    return F.when(text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"), epoch)


def birthday_epoch(text: Column) -> Column:
    """Parse a birthday to epoch seconds, using a sentinel if unknown and clamping early dates."""
    birthday = F.coalesce(readable_date(text), F.lit(UNKNOWN_BIRTHDAY).cast("date"))
    return midnight_epoch(F.greatest(birthday, F.lit(EARLIEST_BIRTHDAY).cast("date")))


def decimal_epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to decimal epoch seconds with microsecond precision."""
    return (timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(18,6)"
    )
