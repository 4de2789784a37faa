"""Query plan helpers that bound the work per task regardless of key skew."""
