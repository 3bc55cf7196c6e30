"""Fleet analyses: vessel history, changed and shared MMSIs, and route similarity."""
