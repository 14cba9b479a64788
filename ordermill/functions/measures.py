"""Cost and margin, computed in 32-bit floats.

Sales and Profit are narrowed to ``float`` first. Cost is their sum (a plus,
not a minus: the enrichment has always added profit to sales) and Margin the
unrounded quotient Profit / Sales, NULL when the narrowed Sales is zero.
Both are then widened to double through their shortest decimal text, so a
32-bit 0.3 is stored as the double 0.3 rather than 0.30000001192092896.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Between these magnitudes (normal floats below ten million) the JVM's own
# float text is the shortest one that reads back as the same float; outside
# them it may carry extra digits.
_SHORT_TEXT_RANGE = (1e-37, 1e7)


def widen_float(value: Column) -> Column:
    """A float widened to double through its shortest decimal text.

    The shortest text is the ``%.Ng`` form with the fewest significant digits
    (1 to 9) that reads back as the same float. Small magnitudes take the
    JVM's float text directly, which is that form; larger ones search N.
    """
    f = value.cast("float")
    d = f.cast("double")
    direct = f.cast("string").cast("double")
    candidates = [F.format_string(f"%.{n}g", d) for n in range(1, 10)]
    searched = F.when(d.isNotNull(), F.coalesce(
        *[F.when(c.try_cast("float") == f, c.try_cast("double")) for c in candidates]))
    low, high = _SHORT_TEXT_RANGE
    plain = (F.abs(d) >= F.lit(low)) & (F.abs(d) < F.lit(high))
    return F.when(plain, direct).otherwise(searched)


def cost_f32(sales: Column, profit: Column) -> Column:
    """Sales + Profit as a 32-bit float."""
    return sales.cast("float") + profit.cast("float")


def margin_f32(sales: Column, profit: Column) -> Column:
    """Profit / Sales as a 32-bit float; NULL when Sales narrows to zero.

    Spark divides floats in double precision; rounding that quotient to float
    gives the correctly rounded 32-bit quotient.
    """
    s = sales.cast("float")
    return F.when(s != F.lit(0.0), F.try_divide(profit.cast("float"), s)).cast("float")


def cost(sales: Column, profit: Column) -> Column:
    return widen_float(cost_f32(sales, profit))


def margin(sales: Column, profit: Column) -> Column:
    return widen_float(margin_f32(sales, profit))
