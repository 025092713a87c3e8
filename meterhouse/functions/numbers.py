"""Exact fixed-point arithmetic on amounts stored as doubles.

Floating-point sums depend on row order, so a mean on a half-cent boundary could round differently
between runs. Here every amount is first rounded to six decimal places, all further arithmetic is
exact, and the result is rounded once, half away from zero.

Casting each row to a decimal is equivalent, but it goes through a string and is several times
slower. Amounts are scaled to integers instead, and only rare values with more than six decimal
places or a very large magnitude fall back to a decimal cast.

Amounts are passed as column names or SQL expressions so view definitions can reuse the arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MILLION = 1_000_000
EXACT_DECIMAL = DecimalType(28, 6)


def to_int(value: Column | str) -> Column:
    """Round half to even: 1.5 and 2.5 both give 2, where a plain cast would truncate."""
    return F.rint(F.nanvl(value, F.lit(None))).cast("int")


def zero_fill(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def to_millionths(amount: str) -> Column:
    """Round the amount to six decimal places and return it as integer millionths."""
    return F.expr(_millionths_sql(amount))


def to_cents(amount: str) -> Column:
    """Round the amount to six decimal places, then to integer cents."""
    # 0.0049995 is the smallest fraction that rounds to half a cent at six decimal places.
    floor_cents = f"floor(abs({amount}) * 100)"
    round_up = f"int(abs({amount}) >= ({floor_cents} * 1e5 + 49995) / 1e7)"
    return F.expr(f"if({amount} < 0, -1, 1) * ({floor_cents} + {round_up})")


def from_cents(cents: str, precision: int) -> Column:
    """Convert integer cents to a decimal with scale 2."""
    return to_fixed_decimal(f"({cents}) * 0.01BD", precision)


def exact_sum(amount: str) -> Column:
    """Aggregate function: return the exact sum of the amount, independent of row order."""
    return F.expr(exact_sum_sql(amount))


def exact_sum_sql(amount: str) -> str:
    """Return :func:`exact_sum` as a SQL expression for use in view definitions."""
    units = f"CAST({amount} AS BIGINT)"
    return _sum_of_parts_sql(units, _millionths_sql(amount, less=units))


def sum_of_millionths(millionths: str) -> Column:
    """Aggregate function: return the exact sum of integer millionths, scaled back to units."""
    return F.expr(
        _sum_of_parts_sql(f"{millionths} div {MILLION}", f"{millionths} % {MILLION}")
    )


def rounded_mean(total: str, count: str, precision: int) -> Column:
    """Round ``total / count`` to cents, avoiding the double rounding of decimal division."""
    rounding_offset = f"if({total} < 0, -1, 1) * ({count})"
    return from_cents(
        f"(200 * {total} + {rounding_offset}) div (2 * ({count}))", precision
    )


def to_fixed_decimal(value: str, precision: int) -> Column:
    """Round to a decimal with scale 2. Overflow raises an error regardless of ANSI mode."""
    dtype = f"decimal({precision},2)"
    error = f"raise_error(string({value}) || ' does not fit {dtype}')"
    return F.expr(
        f"if({value} IS NULL, NULL, coalesce(try_cast({value} AS {dtype}), {error}))"
    )


def _millionths_sql(amount: str, less: str = "0") -> str:
    """Return SQL that converts ``amount - less`` to integer millionths."""
    # Below 1e9 a double is accurate to six decimal places, so the round-trip check is safe.
    scaled = f"rint({amount} * 1e6)"
    return (
        f"if(abs({amount}) < 1e9 AND {scaled} / 1e6 = {amount},"
        f" CAST({scaled} AS BIGINT) - {less} * {MILLION},"
        f" CAST((CAST({amount} AS DECIMAL(25, 6)) - {less}) * {MILLION} AS BIGINT))"
    )


def _sum_of_parts_sql(units: str, millionths: str) -> str:
    """Return SQL summing units and millionths separately to avoid overflow on trillions of rows."""
    return f"CAST(sum({units}) + sum({millionths}) * 0.000001BD AS {EXACT_DECIMAL.simpleString()})"
