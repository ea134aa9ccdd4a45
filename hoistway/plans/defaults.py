"""Default configuration for the fleet."""

from datetime import UTC, datetime

from hoistway.operators.rules import Ticks

# The start of the fleet's history, and the default ``as_of`` timestamp that jobs treat as "now".
# The CLI passes the current time instead.
RECORDS_START = datetime(2024, 2, 26, tzinfo=UTC)
AS_OF = datetime(2025, 4, 4, 21, tzinfo=UTC)
ALL_TICKS = Ticks(RECORDS_START, AS_OF)

# The cutoff for landed polls, a timestamp after a day without data, and the daily runs before and after those polls.
LAST_POLL = datetime(2025, 4, 5, 1, tzinfo=UTC)
WATCH_END = datetime(2025, 4, 6, 12, tzinfo=UTC)
DAILY_RUNS = (datetime(2025, 4, 4, 7, tzinfo=UTC), datetime(2025, 4, 5, 7, tzinfo=UTC))

# Substring rules for lift names; the first match applies.
LABEL_RULES = (("Expresslift", "Express"), ("Lastenlift", "Cargo"), ("Foyer", "Lobby"))
METADATA_RULES = (
    ("Lastenlift", {"building": "Depot", "max_speed_mps": 1.0}),
    ("Süd", {"building": "South wing", "max_speed_mps": 1.6}),
)

# Bounding box of the home region, as latitude and longitude ranges.
HOME_LAT = (49.0, 49.3)
HOME_LON = (9.1, 9.3)
