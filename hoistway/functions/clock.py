"""Date and time helpers that use epoch offsets, so results are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    dayofmonth,
    format_string,
    from_utc_timestamp,
    lit,
    month,
    pmod,
    regexp_replace,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# The fleet's local time zone, used for day boundaries and display times.
LOCAL_ZONE = "Europe/Berlin"

_FAR_PAST_MICROS = 2**61

# ISO 8601 regex fragments. Year 0 is excluded because Python cannot represent it.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_SECONDS = r":\d\d(?:\.\d+)?"
_OFFSET = r"Z|[+-]\d\d(?::?\d\d)?"


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive values are assumed to be UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def floor_to_period(dt: datetime, period: timedelta) -> datetime:
    """Round ``dt`` down to an epoch-aligned period boundary."""
    return EPOCH + (as_utc(dt) - EPOCH) // period * period


def ceil_to_period(dt: datetime, period: timedelta) -> datetime:
    """Return the first period boundary at or after ``dt``."""
    return floor_to_period(as_utc(dt) + period - MICROSECOND, period)


def local_midnight(dt: datetime, zone: str = LOCAL_ZONE) -> datetime:
    """Return the latest midnight in ``zone`` at or before ``dt``."""
    local = as_utc(dt).astimezone(ZoneInfo(zone))
    return as_utc(datetime.combine(local.date(), time.min, local.tzinfo))


def epoch_micros(dt: datetime) -> int:
    return (as_utc(dt) - EPOCH) // MICROSECOND


def epoch_days(day: date) -> int:
    return (day - EPOCH.date()).days


def instant(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal."""
    return timestamp_micros(lit(epoch_micros(dt)))


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{duration // MICROSECOND} microseconds"


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(ts) + offset // MICROSECOND)


def between(column: str, start: datetime | None, end: datetime | None) -> Column:
    """Build the predicate ``start <= column <= end``. A ``None`` bound leaves that side unbounded."""
    start_condition = lit(True) if start is None else col(column) >= instant(start)
    return (
        start_condition
        if end is None
        else start_condition & (col(column) <= instant(end))
    )


def in_half_open_range(
    column: str, start: datetime | None, end: datetime | None
) -> Column:
    """Build the predicate ``start <= column < end``. A ``None`` bound leaves that side unbounded."""
    return between(column, start, None if end is None else as_utc(end) - MICROSECOND)


def period_index(
    ts: Column | str, period: timedelta, origin: datetime = EPOCH
) -> Column:
    """Return the zero-based index of the period containing ``ts``, counted from ``origin`` and negative before it."""
    period_micros = period // MICROSECOND
    # Integer division truncates toward zero. Shift the origin far into the past to get floor division.
    shift = _FAR_PAST_MICROS // period_micros
    return (
        call_function(
            "div",
            unix_micros(ts) + (shift * period_micros - epoch_micros(origin)),
            lit(period_micros),
        )
        - shift
    )


def period_start(ts: Column | str, period: timedelta) -> Column:
    """Truncate ``ts`` to the start of its UTC hour, day or other period."""
    micros = unix_micros(ts)
    return timestamp_micros(micros - pmod(micros, lit(period // MICROSECOND)))


def utc_day(ts: Column | str) -> Column:
    return date_from_unix_date(period_index(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    return pmod(period_index(ts, HOUR), lit(24)).cast("int")


def to_local_timestamp(ts: Column | str, zone: str) -> Column | str:
    """Shift ``ts`` so that its UTC date and time equal the wall-clock time in ``zone``."""
    return ts if zone == "UTC" else from_utc_timestamp(ts, zone)


def local_day(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    return utc_day(to_local_timestamp(ts, zone))


def local_hour(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    return utc_hour(to_local_timestamp(ts, zone))


def at_utc_hour(day: Column | str, hour: int = 0) -> Column:
    """Return the timestamp for ``hour`` UTC on the date ``day``."""
    return timestamp_seconds(
        unix_date(day).cast("bigint") * (DAY // SECOND) + hour * (HOUR // SECOND)
    )


def format_local_time(
    ts: Column | str, zone: str = LOCAL_ZONE, seconds: bool = False
) -> Column:
    """Format ``ts`` as local day, month and time, e.g. ``04.04. 23:05`` or ``04.04. 23:05:09``."""
    local_ts = to_local_timestamp(ts, zone)
    day = utc_day(local_ts)
    units = (MINUTE, SECOND) if seconds else (MINUTE,)
    time_parts = [pmod(period_index(local_ts, unit), lit(60)) for unit in units]
    pattern = "%02d.%02d. %02d" + ":%02d" * len(time_parts)
    return format_string(
        pattern, dayofmonth(day), month(day), utc_hour(local_ts), *time_parts
    )


def parse_iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 calendar date and time, assuming UTC if it has no offset. Invalid input returns null.

    Accepts the extended and basic formats, with a dot or a comma before fractional seconds.
    """
    time_pattern = r"(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?"
    iso_pattern = (
        rf"^(?!0000)(\d{{4}})(-?)(\d\d)\2(\d\d)(?:[T ]{time_pattern}({_OFFSET})?)?\z"
    )
    normalized = when(
        text.rlike(iso_pattern),
        regexp_replace(text, iso_pattern, "$1-$3-$4T$5:$6:$7.$8$9"),
    )
    zero_filled = regexp_replace(normalized, r"(?<=[T:.])(?!\d)", "00")
    is_complete = text.rlike(rf"^{_DATE}T\d\d:\d\d{_SECONDS}(?:{_OFFSET})\z")
    return (
        when(is_complete, text)
        .otherwise(regexp_replace(zero_filled, r"\.\d+$", "$0Z"))
        .try_cast("timestamp")
    )


def parse_utc_seconds(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp. Invalid input returns null."""
    well_formed = text.rlike(rf"^{_DATE} \d\d:\d\d:\d\d\z")
    return when(well_formed, concat(text, lit("Z")).try_cast("timestamp"))


def parse_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` as a date. Other formats and invalid dates return null."""
    return when(text.rlike(rf"^{_DATE}\z"), text.try_cast("date"))


def parse_compact_date(text: Column) -> Column:
    """Parse ``yyyyMMdd`` as a date. Other formats and invalid dates return null."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"^(?!0000)\d{8}\z"), iso_date.try_cast("date"))
