"""Traffic reports for dashboards and trend analysis."""
