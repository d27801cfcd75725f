"""Column expressions: money, months, guarded division and null-aware comparison.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from salespark.schemas import MONEY


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unit_price(amount: str | Column = "amount", quantity: str | Column = "quantity") -> Column:
    """Amount over quantity as a double; null when quantity is 0 or null or amount is null."""
    q = _col(quantity)
    return F.when(q != 0, _col(amount).cast("double") / q.cast("double"))


def month_text(date: str | Column = "order_date") -> Column:
    """The calendar month of a date written ``YYYY-MM``; null for a null date."""
    return F.date_format(_col(date), "yyyy-MM")


def month_start(date: str | Column = "order_date") -> Column:
    """The first day of a date's calendar month; null for a null date."""
    return F.trunc(_col(date), "month")


def exact_sum(c: str | Column = "amount") -> Column:
    """Exact decimal sum of money (nulls skipped, null when every value is null)."""
    return F.sum(_col(c).cast(MONEY))


def to_money(c: str | Column) -> Column:
    """An exact decimal sum as the double that marts publish."""
    return _col(c).cast("double")


def share_percent(part: str | Column, total: str | Column) -> Column:
    """``part / total * 100`` in doubles; 0 when the total is 0; null when the part is null."""
    p, t = _col(part), _col(total)
    return (F.when(p.isNull(), F.lit(None).cast("double"))
            .when(t == 0, F.lit(0.0))
            .otherwise(p.cast("double") / t.cast("double") * F.lit(100.0)))


def percent_change(change: str | Column, base: str | Column) -> Column:
    """``change / base * 100``; 0 when the base is 0."""
    c, b = _col(change), _col(base)
    return F.when(b == 0, F.lit(0.0)).otherwise(c.cast("double") / b.cast("double") * F.lit(100.0))


def differs(a: str | Column, b: str | Column) -> Column:
    """True when two values differ, two nulls counting as equal."""
    return ~_col(a).eqNullSafe(_col(b))


def below_factor_of_mean(value: str | Column, total: str | Column, count: str | Column,
                         factor: float) -> Column:
    """``value < factor * total / count`` decided exactly for two-place money decimals.

    Both sides become whole cents and the factor an exact fraction (``0.8`` is 4/5), so the test
    is ``cents(value) * count * den < cents(total) * num`` in ``decimal(38,0)``. Mixed-scale
    decimal products would otherwise be widened and rounded to cents before comparing; here an
    overflow raises instead of rounding.
    """
    num, den = Decimal(str(factor)).as_integer_ratio()
    whole = "decimal(38,0)"

    def cents(c: str | Column) -> Column:
        return (_col(c) * F.lit(100)).cast(whole)

    return (cents(value) * _col(count).cast(whole) * F.lit(den).cast(whole)
            < cents(total) * F.lit(num).cast(whole))
