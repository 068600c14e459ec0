"""Exact rounding and number formatting.

Means and rates are formed from integer sums and counts and rounded with
integer arithmetic (``div``), so a mean of whole numbers is exact at any row
count; double averages drift at the rounding boundary.  The helpers take SQL
expressions over already aggregated, named columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _unit(digits: int) -> str:
    return "1" if digits == 0 else "0." + "0" * (digits - 1) + "1"


def scaled_decimal_sql(units: str, digits: int, precision: int = 18) -> str:
    """SQL for ``units * 10^-digits`` as an exact ``decimal(precision, digits)``."""
    return (f"CAST(CAST({units} AS DECIMAL(20,0)) * CAST('{_unit(digits)}' AS "
            f"DECIMAL({digits + 1},{digits})) AS DECIMAL({precision},{digits}))")


def ratio_half_away_sql(numerator: str, denominator: str, digits: int,
                        scale: int = 1, precision: int = 18) -> str:
    """SQL for ``numerator * scale / denominator`` rounded half away from zero
    to ``digits`` decimals, as ``decimal(precision, digits)``.

    Both operands are integer-valued; the result is null when the denominator
    is zero or null.
    """
    factor = int(scale) * 10 ** digits
    num = f"(CAST({numerator} AS BIGINT) * {factor})"
    den = f"CAST({denominator} AS BIGINT)"
    units = (f"CASE WHEN {num} < 0 THEN -((-{num} * 2 + {den}) div ({den} * 2)) "
             f"ELSE ({num} * 2 + {den}) div ({den} * 2) END")
    return f"CASE WHEN {den} > 0 THEN {scaled_decimal_sql(units, digits, precision)} END"


def ratio_half_away(numerator: str, denominator: str, digits: int,
                    scale: int = 1, precision: int = 18) -> Column:
    """Column form of :func:`ratio_half_away_sql`."""
    return F.expr(ratio_half_away_sql(numerator, denominator, digits, scale, precision))


def scaled_decimal(units: str, digits: int, precision: int = 18) -> Column:
    """Column form of :func:`scaled_decimal_sql`."""
    return F.expr(scaled_decimal_sql(units, digits, precision))


def ratio_half_even_double(numerator: Column, denominator: Column, digits: int) -> Column:
    """``numerator / denominator`` as a double rounded to ``digits`` decimals,
    ties to even (1/128 gives 0.007812)."""
    return F.bround(numerator.cast("double") / denominator.cast("double"), digits)


def _significant_digits(text: Column) -> Column:
    """Number of significant digits in a Java double text."""
    mantissa = F.substring_index(F.upper(text), "E", 1)
    digits = F.translate(mantissa, "-.", "")
    return F.length(F.rtrim(F.ltrim(digits, F.lit("0")), F.lit("0")))


def _shortest_text(col: Column) -> Column:
    """Shortest round-tripping text of a double.

    The JVM's ``Double.toString`` (Java 17) sometimes prints 16 to 18
    significant digits where fewer read back as the same double; for those
    the shortest of the 14- to 17-digit texts that round-trips is kept.
    (Subnormal doubles, below 2.3e-308, can keep an extra digit.)
    """
    java = col.cast("string")
    candidates = [F.format_string(f"%.{k - 1}e", col) for k in (14, 15, 16, 17)]
    shortest = java
    for text in reversed(candidates):
        shortest = F.when(text.cast("double") == col, text).otherwise(shortest)
    return F.when(_significant_digits(java) >= 16, shortest).otherwise(java)


def _exact_integer_text(col: Column) -> Column:
    """For integer-valued doubles between 2^53 and 2^63 in magnitude: the
    shortest round-tripping digits, rounded from the exact value (the long)
    half to even, with trailing zeros and a point.  Rounding Java's printed
    digits instead can pick the wrong neighbour when they end in 5."""
    exact = col.cast("long").cast("decimal(38,0)")
    width = F.length(F.abs(col.cast("long")).cast("string"))
    best = F.lit(None).cast("decimal(38,0)")
    for k in (17, 16, 15, 14):
        cand = F.lit(None).cast("decimal(38,0)")
        for w in (16, 17, 18, 19):
            if w >= k:
                cand = F.when(width == w, F.bround(exact, k - w)).otherwise(cand)
        best = F.when(cand.cast("double") == col, cand).otherwise(best)
    return F.concat(best.cast("string"), F.lit(".0"))


def plain_decimal_text(col: Column) -> Column:
    """Shortest decimal text of a double, with a point and no exponent.

    ``280.0``, ``0.25``, ``0.0005``, ``10000000.0``; infinities print as
    ``inf``/``-inf`` and NaN as ``nan``.  A text of up to 15 digits without an
    exponent is what the JVM prints already.  Other doubles are rare in
    measurements; their long expression stands in a lambda, which Spark
    interprets, so that it doesn't swell the generated code of every row.
    """
    text = col.cast("string")
    short = col.between(-1e7, 1e7) & (F.length(text) <= 16) & ~text.contains("E")
    return F.when(short, text).otherwise(F.transform(F.array(col), _rare_decimal_text)[0])


def _rare_decimal_text(col: Column) -> Column:
    """The text of any double.  Very large and very small ones come out in exponent form
    (``5.0E-4``), so the mantissa digits are shifted around the point."""
    s = F.upper(_shortest_text(col))
    mantissa = F.substring_index(s, "E", 1)
    exponent = F.substring_index(s, "E", -1).cast("int")
    sign = F.when(mantissa.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    raw_digits = F.translate(mantissa, "-.", "")
    trimmed = F.rtrim(raw_digits, F.lit("0"))
    digits = F.when(trimmed == "", F.lit("0")).otherwise(trimmed)
    width = F.length(digits)
    point = exponent + 1
    shifted = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= width, F.concat(digits, F.repeat(F.lit("0"), point - width), F.lit(".0")))
        .otherwise(F.concat(F.substr(digits, F.lit(1), point), F.lit("."),
                            F.substr(digits, point + 1))))
    exact_range = (F.abs(col) >= F.lit(float(2 ** 53))) & (F.abs(col) < F.lit(9.2e18))
    return (F.when(F.isnan(col), F.lit("nan"))
            .when(col == float("inf"), F.lit("inf"))
            .when(col == float("-inf"), F.lit("-inf"))
            .when(exact_range, _exact_integer_text(col))
            .when(~s.contains("E"), s)
            .otherwise(F.concat(sign, shifted)))
