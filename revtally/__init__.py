"""Sales-operations reporting on Spark: ingestion, validation, reconciliation and KPI reports."""
