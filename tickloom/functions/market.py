"""Row-level market calculations: price changes, prediction errors and indicator zones."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.numbers import to_column

# RSI thresholds for overbought and oversold markets.
OVERBOUGHT, OVERSOLD = 70, 30
# Chart padding above and below the data, in price units.
AXIS_MARGIN = 10

_ROUNDING_TOLERANCE = 5e-7


def percent_change(first: Column | str, last: Column | str) -> Column:
    """Return the percentage change from ``first`` to ``last``, or null if ``first`` is 0."""
    return F.try_divide(to_column(last) - to_column(first), first) * 100


def change_direction(change: Column | str) -> Column:
    """Return ``down`` for a negative change and ``up`` otherwise, preserving nulls."""
    return F.when(to_column(change) < 0, "down").when(to_column(change) >= 0, "up")


def gain(change: Column | str) -> Column:
    """Return the change if positive, or 0 otherwise (including null)."""
    return F.greatest(F.lit(0.0), change)


def loss(change: Column | str) -> Column:
    """Return the magnitude of the change if negative, or 0 otherwise (including null)."""
    return gain(-to_column(change))


def error_pct(actual: Column | str, predicted: Column | str) -> Column:
    """Return the absolute error as a percentage of ``actual``, or null if ``actual`` is 0."""
    return F.try_divide(F.abs(to_column(actual) - to_column(predicted)), actual) * 100


def rsi_zone(rsi: Column | str) -> Column:
    """Classify RSI at six-decimal precision so floating-point error cannot cross a threshold."""
    rsi = to_column(rsi)
    return (
        F.when(rsi >= OVERBOUGHT + _ROUNDING_TOLERANCE, "overbought")
        .when(rsi < OVERSOLD - _ROUNDING_TOLERANCE, "oversold")
        .when(rsi.isNotNull(), "neutral")
    )


def band_side(
    value: Column | str, lower_band: Column | str, upper_band: Column | str
) -> Column:
    """Return ``above`` or ``below`` if a value is outside its bands by more than rounding error."""
    value = to_column(value)
    tolerance = 1e-9 * F.abs(value)
    return F.when(value - to_column(upper_band) > tolerance, "above").when(
        to_column(lower_band) - value > tolerance, "below"
    )
