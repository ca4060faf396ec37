"""Weather categories."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class WeatherCategory(NamedTuple):
    """A weather dimension row covering a range of WMO weather codes."""

    category_id: int
    wmo_code_from: int
    wmo_code_to: int
    wmo_description: str
    weather_category: str

    @property
    def is_adverse(self) -> bool:
        return self.weather_category not in ("Clear", "Fog")


# The WMO weather interpretation codes with their published descriptions, and the category of each range.
WEATHER_CATEGORIES = (
    WeatherCategory(0, 0, 0, "Clear sky", "Clear"),
    WeatherCategory(
        1, 1, 3, "Clear sky / Mainly clear, partly cloudy, and overcast", "Clear"
    ),
    WeatherCategory(2, 45, 48, "Fog and depositing rime fog", "Fog"),
    WeatherCategory(3, 51, 55, "Drizzle: Light, moderate, and dense intensity", "Rain"),
    WeatherCategory(
        4, 56, 57, "Freezing Drizzle: Light and dense intensity", "Freezing Rain"
    ),
    WeatherCategory(5, 61, 65, "Rain: Slight, moderate and heavy intensity", "Rain"),
    WeatherCategory(
        6, 66, 67, "Freezing Rain: Light and heavy intensity", "Freezing Rain"
    ),
    WeatherCategory(
        7, 71, 75, "Snow fall: Slight, moderate, and heavy intensity", "Snow"
    ),
    WeatherCategory(8, 77, 77, "Snow grains", "Snow"),
    WeatherCategory(9, 80, 82, "Rain showers: Slight, moderate, and violent", "Rain"),
    WeatherCategory(10, 85, 86, "Snow showers slight and heavy", "Snow"),
    WeatherCategory(11, 95, 95, "Thunderstorm: Slight or moderate", "Storm"),
    WeatherCategory(12, 96, 99, "Thunderstorm with slight and heavy hail", "Storm"),
)


def weather_category_id(code: Column) -> Column:
    """Map a WMO code to its category ID, ignoring any fractional part. Null if the code is missing or above 99.

    Only code 0 maps to clear sky. A code outside the listed ranges is assigned to the next higher range.
    """
    int_code = code.try_cast("bigint")
    clear_sky, *other_categories = WEATHER_CATEGORIES
    category_id = F.when(int_code == clear_sky.wmo_code_to, clear_sky.category_id)
    for category in other_categories:
        category_id = category_id.when(
            code < category.wmo_code_to + 1, category.category_id
        )
    return category_id


def is_adverse(category_id: Column) -> Column:
    """Check whether the category is rain, snow or storm."""
    return category_id.isin(
        [category.category_id for category in WEATHER_CATEGORIES if category.is_adverse]
    )


def is_fair(category_id: Column) -> Column:
    """Check whether the category is known and not adverse."""
    return category_id.isin(
        [
            category.category_id
            for category in WEATHER_CATEGORIES
            if not category.is_adverse
        ]
    )


def is_storm(category_id: Column) -> Column:
    """Check whether the category is a thunderstorm."""
    storm_ids = [
        category.category_id
        for category in WEATHER_CATEGORIES
        if category.weather_category == "Storm"
    ]
    return category_id.isin(storm_ids)
