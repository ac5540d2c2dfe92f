"""Text formatting for the dashboard's metric cards."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Card name -> (metric column, text template, decimal places).
CARDS = {
    "change_card": ("price_change_pct", "Change: {}%", 2),
    "lowest_card": ("lowest_price", "Lowest Price: ${}", 2),
    "highest_card": ("highest_price", "Highest Price: ${}", 2),
    "volume_card": ("volume", "Volume: ${}", 0),
}

# Compute the digits of a large integer ``size`` by repeatedly doubling its leading bits across 18
# groups of 18 digits, enough for the largest double. A carry never propagates past the next group.
_BINARY_EXPONENT_SQL = "int(greatest(floor(log2(size)) - 54, 0))"
_LARGE_NUMBER_DIGITS_SQL = f"""ltrim('0', array_join(transform(
    aggregate(
        array_repeat(0, {_BINARY_EXPONENT_SQL}),
        concat(array_repeat(0L, 17), array(bigint(size / pow(2, {_BINARY_EXPONENT_SQL})))),
        (groups, step) -> zip_with(
            groups,
            slice(groups, 2, 17),
            (own, next) -> 2 * own % {10**18} + if(2 * next >= {10**18}, 1, 0))),
    group -> lpad(string(group), 18, '0')), ''))"""


def metric_cards() -> dict[str, Column]:
    """Return text expressions for the four metric cards; a null metric yields a null card."""
    return {
        card: F.replace(
            F.lit(template), F.lit("{}"), format_fixed_point(metric, decimals)
        )
        for card, (metric, template, decimals) in CARDS.items()
    }


def format_fixed_point(value: str, decimals: int) -> Column:
    """Format a double's exact value with up to two decimals, rounding half to even: 2.675 -> 2.67.

    Spark's built-in formatting rounds the shortest decimal representation instead. Here the
    fraction is an integer multiple of 2^-60, which is exact for all values not rounding to zero.
    """
    scale_factor = 10**decimals
    zero_suffix = f"{0:.{decimals}f}"[1:]
    fraction = f"(CAST(bigint(size % 1 * {2**60}) AS decimal(19, 0)) * {scale_factor})"
    truncated = f"(bigint(size) * {scale_factor} + {fraction} DIV {2**60})"
    rounded = f"CAST({truncated} + int({fraction} % {2**60} + {truncated} % 2 > {2**59}) AS decimal(19, 0))"
    digits = f"""CASE
        WHEN size < {2**53} THEN string(CAST({rounded} / {scale_factor} AS decimal(19, {decimals})))
        WHEN size < double('inf') THEN {_LARGE_NUMBER_DIGITS_SQL} || '{zero_suffix}'
        ELSE lower(left(string(size), 3)) END"""
    sign = f"if(startswith(string({value}), '-'), '-', '')"
    return F.expr(f"{sign} || transform(array(abs({value})), size -> {digits})[0]")
