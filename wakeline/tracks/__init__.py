"""Vessel track analysis: time-ordered positions and the events derived from them."""
