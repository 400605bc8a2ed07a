"""Column functions for monetary amounts, ratios and other arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, monotonically_increasing_id

# Sum amounts as decimals so that totals do not depend on row order.
AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"

# The low 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
MAX_ROWS_PER_PARTITION = 2**33

_DIGITS = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_ZERO = r"(?:0++\.?0*+|\.0++)"
_NUMBER_PATTERN = rf"^ *[+-]?{_DIGITS}(?:[eE][+-]?0*[0-9]{{1,5}})? *\z"
# Matches zero with any exponent, or any number with a very large negative exponent. A cast would
# reject the former and expand the latter digit by digit.
_ZERO_OR_UNDERFLOW_PATTERN = (
    rf"^ *[+-]?(?:{_ZERO}[eE][+-]?[0-9]+|{_DIGITS}[eE]-0*+[0-9]{{6,}}) *\z"
)


def parse_amount(text: str) -> Column:
    """Parse an ASCII decimal, rounding half away from zero to cents. Return null on invalid input or overflow."""
    return expr(f"""
        coalesce(
            CASE WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast({text} AS {AMOUNT_TYPE}) END,
            CASE WHEN {text} RLIKE r'{_ZERO_OR_UNDERFLOW_PATTERN}' THEN CAST(0 AS {AMOUNT_TYPE}) END)
        """)


def ratio(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator`` as an unrounded double, or null if ``denominator`` is 0."""
    return expr(
        f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"
    )


def percent(numerator: str, denominator: str) -> Column:
    """Return the ratio of two counts as a percentage, rounded half up to one decimal using integer arithmetic."""
    return expr(f"((2000 * {numerator} + {denominator}) div (2 * {denominator})) / 10D")


def round_down(number: str, step: int) -> Column:
    """Round an integer toward negative infinity to a multiple of ``step``."""
    return expr(f"{number} - pmod({number}, {step})")


def row_index_in_partition() -> Column:
    """Return the zero-based row index within each partition, bounded by ``MAX_ROWS_PER_PARTITION``."""
    return monotonically_increasing_id() % MAX_ROWS_PER_PARTITION


def as_double(col_name: str) -> Column:
    """Cast an exact total to double for reporting, keeping the column name."""
    return expr(f"CAST({col_name} AS double) AS {col_name}")


def fee_band(fee: str) -> Column:
    """Truncate a fee to one significant digit (34,700 becomes 30,000) to keep band cardinality low."""
    digits = f"CAST(CAST(greatest({fee}, 0) AS bigint) AS string)"
    return expr(f"CAST(rpad(left({digits}, 1), length({digits}), '0') AS bigint)")
