"""Readers for the typed input tables and the CSV files delivered by the source systems."""
