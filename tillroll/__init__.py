"""tillroll: retail sales, stock and customer analytics as Spark DataFrame jobs.

Raw store, web, returns, inventory, customer and change-feed extracts become
bronze (renamed raw) tables, silver (cleaned, enriched) facts and dimensions,
and gold KPI marts.  Every job is a DataFrame-to-DataFrame function; only
``tillroll.sources`` reads or writes storage.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
