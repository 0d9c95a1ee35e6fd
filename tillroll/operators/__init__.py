"""Reusable DataFrame operators: relational helpers, slowly changing
dimensions and data quality checks."""
