"""Default dates for the built-in queries. The jobs themselves take them as arguments."""

from datetime import UTC, date, datetime

AS_OF = date(2026, 5, 1)
FIRST_YEAR = 1995
POPULATION_YEAR = 2024
SOURCES_CHECKED_AT = datetime(2026, 5, 4, tzinfo=UTC)
NETWORKS_CHECKED_AT = datetime(2026, 5, 2, 12, tzinfo=UTC)
