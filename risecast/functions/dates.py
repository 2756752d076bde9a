"""Derive dates from strings and timestamps, independently of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vendor bar timestamps are formatted like "Mon Mar 04 00:00:00 +0800 2024".
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_HOUR = r"(?:[01]\d|2[0-3])"
_SIXTY = r"[0-5]\d"
_YEAR = r"(?!0000)\d{4}"
VENDOR_TIME = (
    rf"\A(?:{'|'.join(WEEKDAYS)}) (?:{'|'.join(MONTHS)}) \d\d "
    rf"{_HOUR}:{_SIXTY}:{_SIXTY} [+-]{_HOUR}{_SIXTY} {_YEAR}\z"
)
ISO_DATE = rf"\A{_YEAR}-\d\d-\d\d\z"

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24
SECONDS_PER_DAY = HOURS_PER_DAY * SECONDS_PER_HOUR


def parse_vendor_date(text: Column) -> Column:
    """Parse the date from a vendor timestamp, or return null if the format or date is invalid.

    The UTC offset is ignored because the local date is the exchange's trading day.
    """
    month = F.find_in_set(text.substr(5, 3), F.lit(",".join(MONTHS)))
    date = F.concat_ws("-", text.substr(27, 4), month, text.substr(9, 2))
    return F.when(text.rlike(VENDOR_TIME), date.try_cast("date"))


def parse_iso_date(text: Column) -> Column:
    """Parse an ISO date such as "2024-03-04", or return null if the format or date is invalid."""
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def utc_date(instant: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def unix_hour(instant: Column) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch, rounding down."""
    return F.floor(F.unix_seconds(instant) / SECONDS_PER_HOUR)
