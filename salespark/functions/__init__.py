"""Column expressions shared by the operators."""

from salespark.functions.expressions import (
    differs,
    exact_sum,
    month_start,
    month_text,
    percent_change,
    share_percent,
    to_money,
    unit_price,
)
