"""Numeric string parsing and exact decimal arithmetic for monetary values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

_DIGITS = r"\A[+-]?\d+\z"
_MANTISSA = r"[+-]?(?:\d+\.?\d*|\.\d+)"
# Limit exponents to four digits, because the cast computes the full power of ten.
_NUMERAL = rf"\A{_MANTISSA}(?:[eE][+-]?0*\d{{1,4}})?\z"
_ZERO = r"\A[+-]?(?:0+\.?0*|\.0+)[eE][+-]?\d+\z"
_UNDERFLOW = rf"\A{_MANTISSA}[eE]-0*[1-9]\d{{4,}}\z"


def parse_money_sql(text: str) -> str:
    """Return the SQL expression for :func:`parse_money`, usable inside a SQL lambda."""
    return f"""coalesce(
        IF({text} RLIKE r'{_NUMERAL}', try_cast({text} AS {MONEY}), NULL),
        IF({text} RLIKE r'{_ZERO}|{_UNDERFLOW}', 0, NULL))"""


def parse_money(column: str) -> Column:
    """Parse a decimal string as money, rounding half away from zero. Return null if invalid."""
    return F.expr(parse_money_sql(column))


def parse_integer_sql(text: str) -> str:
    """Return the SQL expression for :func:`parse_integer`.

    A value is an integer if rounding leaves its significant digits unchanged.
    """

    def significant_digits_sql(expr: str) -> str:
        return rf"btrim(regexp_replace(string({expr}), r'[eE].*|\D', ''), '0')"

    rounded = f"try_cast({text} AS decimal(19,0))"
    return f"""CASE WHEN {text} RLIKE r'{_DIGITS}' THEN try_cast({text} AS bigint)
        WHEN {text} RLIKE r'{_ZERO}' THEN 0
        WHEN {text} IS NULL OR {text} NOT RLIKE r'{_NUMERAL}' THEN NULL
        WHEN {significant_digits_sql(text)} = {significant_digits_sql(rounded)}
        THEN try_cast({rounded} AS bigint) END"""


def parse_integer(column: str) -> Column:
    """Parse an integer, including forms such as ``12.0`` and ``1e3``. Return null otherwise."""
    return F.expr(parse_integer_sql(column))


def signed_total_sql(value: str, sign: str) -> str:
    """Return a SQL aggregate for the exact sum of 64-bit values times ``sign`` (1 or -1).

    Sufficiently wide decimals allocate several objects per row. Instead, each value is split into
    three bit fields that are summed as integers, which is safe for up to two trillion rows. Only
    the three partial sums are converted to decimals.
    """
    mask = 2**22 - 1
    bit_fields = {
        1: f"{value} & {mask}",
        2**22: f"shiftright({value}, 22) & {mask}",
        2**44: f"shiftright({value}, 44)",
    }
    terms = [
        f"sum({sign} * ({bits})) * {weight}BD" for weight, bits in bit_fields.items()
    ]
    return f"({' + '.join(terms)})"


def money_total(column: str) -> Column:
    """Aggregate a column to its exact sum, or 0 if it has no non-null values."""
    return F.expr(f"CAST(coalesce(sum({column}), 0) AS {MONEY_TOTAL})")


def money_average(column: str) -> Column:
    """Aggregate a column to its mean, or 0 if it has no non-null values.

    The mean is rounded half away from zero to cents. It is computed in integer cents, because
    rounding Spark's six-decimal average would cause double rounding.
    """
    total = f"sum({column})"
    count = f"count({column})"
    cents = f"({total} * 200 + IF({total} < 0, -{count}, {count})) DIV (2 * {count})"
    return F.expr(f"CAST(IF({count} = 0, 0, {cents}) * 0.01BD AS {MONEY})")
