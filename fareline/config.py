"""Parameters of the trip build.

Every threshold lives in one frozen dataclass so a job can be re-run with
different bounds without touching operator code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class SuspectBounds:
    """Inclusive plausibility bounds; a value outside them flags the row as suspect."""

    distance_min: str = "0"
    distance_max: str = "100"
    fare_min: str = "0"
    fare_max: str = "1000"
    passengers_min: int = 0
    passengers_max: int = 8


@dataclass(frozen=True)
class BuildConfig:
    """Reporting window, validity rules and plausibility bounds of a build."""

    # Reporting window: start inclusive, end exclusive, wall-clock time.
    window_start: dt.datetime = dt.datetime(2026, 1, 1)
    window_end: dt.datetime = dt.datetime(2026, 4, 1)
    # Fares below this floor (dollars) make a record invalid.
    fare_floor: str = "-10.00"
    bounds: SuspectBounds = field(default_factory=SuspectBounds)
    # Payment codes whose tips the meter cannot observe (cash, no charge, dispute, unknown, voided).
    unobservable_tip_codes: tuple[int, ...] = (2, 3, 4, 5, 6)
    # Payment codes for which a negative total is expected (no charge, dispute, voided).
    negative_total_exempt_codes: tuple[int, ...] = (3, 4, 6)
    # Payment code of card trips.
    card_payment_code: int = 1
    # Service zone value that marks an airport.
    airport_service_zone: str = "Airports"
    # Share of zero-tip card trips above which the tip check warns.
    zero_tip_threshold: float = 0.15
    # Largest lookup, in rows, that is broadcast to every executor.
    broadcast_row_limit: int = 100_000

    @property
    def window_start_date(self) -> dt.date:
        return self.window_start.date()

    @property
    def window_end_date(self) -> dt.date:
        return self.window_end.date()


DEFAULT_CONFIG = BuildConfig()

# Accepted values of the coded trip columns.
ACCEPTED_VENDOR_IDS = (1, 2, 6, 7)
ACCEPTED_RATE_CODES = (1, 2, 3, 4, 5, 6, 99)
ACCEPTED_STORE_AND_FWD_FLAGS = ("Y", "N")
ACCEPTED_PAYMENT_TYPES = (0, 1, 2, 3, 4, 5, 6)
