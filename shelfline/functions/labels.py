"""Business labels for curated products."""

from pyspark.sql import Column
from pyspark.sql.functions import isnan, when

BUDGET = "budget"
MID_RANGE = "mid-range"
PREMIUM = "premium"

# Inclusive lower and upper bounds of the mid-range price tier.
MID_RANGE_FROM, MID_RANGE_TO = 20, 100

# Inclusive lower bounds for medium and high ratings.
MEDIUM_FROM, HIGH_FROM = 3, 4


def price_tier(price: Column) -> Column:
    """Classify a price as ``budget``, ``mid-range`` or ``premium``. Null and NaN map to null."""
    return (
        when(price < MID_RANGE_FROM, BUDGET)
        .when(price <= MID_RANGE_TO, MID_RANGE)
        .when(price.isNotNull() & ~isnan(price), PREMIUM)
    )


def rating_label(rate: Column) -> Column:
    """Classify a rating as ``low``, ``medium`` or ``high``, without a range check. Null and NaN map to null."""
    return (
        when(rate < MEDIUM_FROM, "low")
        .when(rate < HIGH_FROM, "medium")
        .when(rate.isNotNull() & ~isnan(rate), "high")
    )
