"""Data quality audits of the raw feed and of the rows dropped or retained during cleaning."""
