"""Exact rounding helpers, all built from native Column expressions.

Reports round money, ratios and means half away from zero to two places from
the *exact* value. Spark's decimal division keeps only a limited scale before
rounding, which can round twice (12.3449996 -> 12.345 -> 12.35), and doubles
cannot hold most decimal fractions. ``exact_ratio`` therefore works on scaled
integers: for integers N and D,

    round_half_away(N / D) = sign(N) * sign(D) * floor((2|N| + |D|) / (2|D|))

which is evaluated with decimal(38, 0) arithmetic and stays inside codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
INT_DEC = DecimalType(38, 0)


def _as_column(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(value)


def _scaled_integer(value: Column, in_scale: int) -> Column:
    """``value * 10**in_scale`` as decimal(38, 0); exact when value has at most in_scale places."""
    return (value.cast(DecimalType(38, in_scale)) * F.lit(10**in_scale)).cast(INT_DEC)


def exact_ratio_sql(numerator: str, denominator: str, scale: int = 2, multiplier: int = 1, in_scale: int = 4) -> str:
    """SQL text of ``exact_ratio`` for SQL operands (column names or expressions).

    Uses exact integral division (``div``) on the scaled integers; the sign is
    applied once, so each operand appears only a few times in the expression.
    """
    f = 10**in_scale
    n = f"CAST(({numerator}) * {f} AS DECIMAL(38,0))"
    d = f"CAST(({denominator}) * {f} AS DECIMAL(38,0))"
    k = 2 * multiplier * 10**scale
    sign = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END)"
    quotient = f"((abs({n}) * {k} + abs({d})) div (2 * abs({d})))"
    body = f"CASE WHEN {d} = 0 THEN NULL ELSE {sign} * {quotient} END"
    return f"CAST(CAST({body} AS DECIMAL(38,0)) / {10**scale} AS DECIMAL(18,{scale}))"


def exact_ratio(numerator, denominator, scale: int = 2, multiplier: int = 1, in_scale: int = 4) -> Column:
    """``round(multiplier * numerator / denominator, scale)`` rounded half away from zero, exactly.

    Operands are SQL text (a column name or an expression such as
    ``sum(sales)``), Columns, or numbers, with at most ``in_scale`` decimal
    places. Returns decimal(18, scale); null when either operand is null or
    the denominator is 0.
    """
    if isinstance(numerator, (str, int)) and isinstance(denominator, (str, int)):
        return F.expr(exact_ratio_sql(str(numerator), str(denominator), scale, multiplier, in_scale))
    n = _scaled_integer(_as_column(numerator), in_scale)
    d = _scaled_integer(_as_column(denominator), in_scale)
    # A zero or null denominator becomes null, which every operator below propagates.
    abs_d = F.abs(F.nullif(d, F.lit(0).cast(INT_DEC)))
    top = F.abs(n) * F.lit(2 * multiplier * 10**scale) + abs_d
    bottom = abs_d * F.lit(2)
    quotient = ((top - top % bottom) / bottom).cast(INT_DEC)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return ((quotient * sign).cast(INT_DEC) / F.lit(10**scale)).cast(DecimalType(18, scale))


def round_money(value) -> Column:
    """Round an exact decimal half away from zero to 2 places as decimal(18, 2)."""
    return F.round(_as_column(value), 2).cast(MONEY)


def rint2(value) -> Column:
    """Round a double to 2 places the way NumPy does: rint(x * 100) / 100 (half to even on the binary value)."""
    return F.rint(_as_column(value).cast("double") * F.lit(100.0)) / F.lit(100.0)
