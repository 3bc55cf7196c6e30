"""Readers for the raw CSV feed and its line archive."""
