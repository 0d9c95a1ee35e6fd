"""Text helpers for the DuckDB statements that restate each job in SQL.

DuckDB divides decimals as doubles, so these helpers round ratios with
integer arithmetic instead: the quotient of two exact integers, rounded
half away from zero.  The statements read the raw tables as views named
after them.
"""

from __future__ import annotations


def dbl(x: str) -> str:
    return f"CAST({x} AS DOUBLE)"


def r(x: str, digits: int = 2) -> str:
    """Round an exact decimal half away from zero, as a double."""
    return f"CAST(ROUND({x}, {digits}) AS DOUBLE)"


def _int(x: str, dp: int) -> str:
    return f"CAST(ROUND(({x}) * {10 ** dp}) AS HUGEINT)"


def ratio(num: str, den: str, num_dp: int = 2, den_dp: int = 0,
          scale: int = 1, digits: int = 2) -> str:
    """``num / den * scale`` rounded half away from zero, exactly.

    ``num_dp`` and ``den_dp`` are the decimal places the operands carry.
    NULL when the divisor is zero or NULL.
    """
    a = f"({_int(num, num_dp)} * {scale * 10 ** (digits + den_dp)})"
    b = _int(den, den_dp) + f" * {10 ** num_dp}"
    q = (f"(SIGN({a}) * SIGN({b}) * ((2 * ABS({a}) + ABS({b})) "
         f"// (2 * ABS({b}))))")
    return (f"CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL "
            f"ELSE CAST({q} AS DOUBLE) / {10 ** digits} END")


def raw_ratio(num: str, den: str, scale: int = 1) -> str:
    """Unrounded ``num / den * scale`` as a double; NULL on a zero divisor."""
    return (f"CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL "
            f"ELSE CAST({num} AS DOUBLE) * {scale} / CAST({den} AS DOUBLE) END")


CLEAN_STORE_LINES = """
SELECT ss.*, d.d_date, d.d_year, d.d_moy, d.d_day_name, d.d_holiday,
       COALESCE(ss.ss_net_profit, 0) AS profit
FROM store_sales ss JOIN date_dim d ON ss.ss_sold_date_sk = d.d_date_sk
WHERE ss.ss_net_paid IS NOT NULL AND ss.ss_quantity > 0
"""

CLEAN_WEB_LINES = """
SELECT ws.*, d.d_date, d.d_year, d.d_moy,
       COALESCE(ws.ws_net_profit, 0) AS profit
FROM web_sales ws JOIN date_dim d ON ws.ws_sold_date_sk = d.d_date_sk
WHERE ws.ws_net_paid IS NOT NULL AND ws.ws_quantity > 0
"""

CHANNEL_LINES = f"""
SELECT 'Store' AS channel, ss_ticket_number AS order_id, d_year, d_moy,
       ss_quantity AS quantity, ss_net_paid AS paid, profit
FROM ({CLEAN_STORE_LINES})
UNION ALL
SELECT 'Web' AS channel, ws_order_number, d_year, d_moy, ws_quantity,
       ws_net_paid, profit
FROM ({CLEAN_WEB_LINES})
"""

# Monthly channel rows with rounded money, as the omnichannel mart has them.
CHANNEL_MONTHS = f"""
SELECT channel, d_year AS sales_year, d_moy AS sales_month,
       COUNT(DISTINCT order_id) AS total_orders,
       SUM(quantity) AS total_units_sold,
       ROUND(SUM(paid), 2) AS total_revenue,
       ROUND(SUM(profit), 2) AS total_profit
FROM ({CHANNEL_LINES})
GROUP BY 1, 2, 3
"""
