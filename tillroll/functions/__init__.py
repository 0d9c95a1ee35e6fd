"""Column expressions: money, ratios, rounding and business labels."""

from tillroll.functions.money import (
    as_money, money, money_sum, ratio, rounded, to_double,
)

__all__ = ["as_money", "money", "money_sum", "ratio", "rounded", "to_double"]
