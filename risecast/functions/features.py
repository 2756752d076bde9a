"""Feature expressions: eight features per bar, 24 per three-bar row."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from risecast.functions.numbers import safe_divide
from risecast.schemas import (
    BAR_FEATURES,
    FEATURES,
    INDICATOR_COLUMNS,
    NESTED_FEATURES,
    PRICE_COLUMNS,
)

NULL_FEATURE = "null_feature"
NON_FINITE_FEATURE = "non_finite_feature"


def bar_features(bar: Column | None = None) -> Column:
    """Build a struct of a bar's high/low distances relative to open and close, and its indicators.

    Reads from the ``bar`` struct if given, otherwise from the current row.
    """
    get_field = F.col if bar is None else bar.getField
    high, low = get_field("high"), get_field("low")
    ratios = [
        safe_divide(distance, price)
        for price in (get_field("open"), get_field("close"))
        for distance in (high - price, price - low)
    ]
    values = ratios + [get_field(name) for name in INDICATOR_COLUMNS]
    return F.struct(*[value.alias(name) for value, name in zip(values, BAR_FEATURES)])


def has_null_price(bar: Column | None = None) -> Column:
    """Check whether any price in ``bar`` (default: the current row) is null. NaN is not null."""
    if bar is None:
        return _any_null(PRICE_COLUMNS)
    return F.greatest(*[bar[name].isNull() for name in PRICE_COLUMNS])


def invalid_feature_reason(features: Sequence[str] = NESTED_FEATURES) -> Column:
    """Return the reason the features are invalid as model input, or null if they are valid."""
    any_non_finite = F.expr(
        " OR ".join(f"abs({name}) >= double('inf')" for name in features)
    )
    return F.when(_any_null(features), NULL_FEATURE).when(
        any_non_finite, NON_FINITE_FEATURE
    )


def flat_features() -> list[Column]:
    """Flatten the ``first``, ``second`` and ``third`` structs into 24 feature columns."""
    return [
        F.expr(f"{nested} AS {flat}") for nested, flat in zip(NESTED_FEATURES, FEATURES)
    ]


def feature_array() -> Column:
    """Build an array of the ``first``, ``second`` and ``third`` features in model input order."""
    return F.expr(f"array({', '.join(NESTED_FEATURES)})")


def feature_name(position: Column) -> Column:
    """Return the flattened name of the feature at ``position`` in ``feature_array``."""
    return F.lit(list(FEATURES))[position]


def _any_null(columns: Sequence[str]) -> Column:
    return F.expr(" OR ".join(f"{name} IS NULL" for name in columns))
