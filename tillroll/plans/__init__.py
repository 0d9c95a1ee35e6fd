"""Jobs: bronze ingestion, silver cleaning, gold marts, metrics, KPIs,
scorecard, slowly changing dimensions, data quality and configured runs."""
