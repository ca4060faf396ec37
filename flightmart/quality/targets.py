"""Expected values and thresholds for the data quality audits."""

from collections.abc import Sequence
from dataclasses import dataclass

from flightmart.functions.dates import COVERED_PERIODS, Period


@dataclass(frozen=True)
class AuditThresholds:
    """Audit thresholds. The defaults assume a full load of US flights for the two covered quarters."""

    airlines: int = 17
    min_airports: int = 360
    min_named_airports_pct: float = 99.5
    min_named_codes_pct: float = 99.499
    dates: int = 184
    holidays: int = 4
    periods: Sequence[Period] = COVERED_PERIODS
    weather_categories: int = 13
    min_facts: int = 3_500_000
    min_weather_pct: float = 99.0
    delayed_pct: tuple[float, float] = (20.0, 40.0)


DEFAULT_THRESHOLDS = AuditThresholds()
