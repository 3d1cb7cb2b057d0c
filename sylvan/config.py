"""Study parameters: categories, years, event window, programme start, coordinate box and survey codes."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class StudyConfig:
    # Offence descriptions studied, matched exactly (case and spaces count).
    categories: tuple[str, ...] = (
        "FELONY ASSAULT",
        "ROBBERY",
        "BURGLARY",
        "PETIT LARCENY",
        "GRAND LARCENY",
        "GRAND LARCENY OF MOTOR VEHICLE",
    )
    # Study years, inclusive.
    year_start: int = 2006
    year_end: int = 2019
    # Event-time window; event times beyond it pool into the end bins.
    rel_year_min: int = -4
    rel_year_max: int = 8
    # Event time left out of the second-stage regression.
    reference_period: int = -1
    # First season of the planting programme.
    programme_start: int = 2007
    # Seasons are written as two-digit years; this is added to the digits.
    season_base: int = 2000
    # Valid complaint coordinates, bounds inclusive.
    lat_min: float = 40.0
    lat_max: float = 41.0
    lon_min: float = -75.0
    lon_max: float = -73.0
    # County FIPS code to borough name.
    county_borough: tuple[tuple[str, str], ...] = (
        ("005", "Bronx"),
        ("047", "Brooklyn"),
        ("061", "Manhattan"),
        ("081", "Queens"),
        ("085", "Staten Island"),
    )
    # Display order of boroughs in descriptive tables.
    borough_order: tuple[str, ...] = (
        "Manhattan", "Bronx", "Brooklyn", "Queens", "Staten Island",
    )
    # Normal critical value used for 95% intervals.
    critical_value: float = 1.96
    # Width of tract ids after zero padding.
    geoid_width: int = 11
    # Survey codes that mean "not available".
    survey_sentinels: tuple[float, ...] = (
        -666666666.0, -999999999.0, -888888888.0, -222222222.0,
    )
    # EPSG code of the projected system used for site centroids (UTM 18N).
    projected_epsg: int = 32618
    utm_zone: int = 18
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def years(self) -> list[int]:
        return list(range(self.year_start, self.year_end + 1))

    @property
    def central_meridian(self) -> float:
        return -183.0 + 6.0 * self.utm_zone


DEFAULT_CONFIG = StudyConfig()
