"""Sport labels derived from the service's activity type key."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Activity type keys of the fitness service and the sport label each one is
# reported under. The match is exact and case-sensitive; any other key, a null
# key or a missing type struct is reported as OTHER.
SPORT_LABELS = {
    "basketball": "Basketball",
    "road_biking": "Cycling",
    "gravel_cycling": "Cycling",
    "cycling": "Commuting (Bike)",
    "running": "Running",
    "strength_training": "Strength",
    "virtual_ride": "Virtual Cycling",
    "walking": "Walking/Hiking",
    "hiking": "Walking/Hiking",
}

OTHER = "Other"

# Type keys counted as rides by the ride highlights and the ride scatter data
# (label "Cycling"; commutes and virtual rides are not rides here).
RIDE_TYPE_KEYS = ("road_biking", "gravel_cycling")


def sport_label(type_key: Column, mapping: dict[str, str] = SPORT_LABELS) -> Column:
    """Map a type key to its label with a literal map lookup (no UDF)."""
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.coalesce(F.try_element_at(lookup, type_key), F.lit(OTHER))


def known_type(type_key: Column, mapping: dict[str, str] = SPORT_LABELS) -> Column:
    return type_key.isin(list(mapping))


def sport_label_sql(type_key: str, mapping: dict[str, str] = SPORT_LABELS) -> str:
    """The same lookup as :func:`sport_label`, as one SQL expression."""
    pairs = ", ".join(f"'{k}', '{v}'" for k, v in mapping.items())
    return f"coalesce(try_element_at(map({pairs}), {type_key}), '{OTHER}')"
