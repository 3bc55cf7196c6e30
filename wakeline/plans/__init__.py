"""Lakehouse pipeline jobs: raw CSV to bronze, silver and gold, plus the Parquet export of the gold tables."""
