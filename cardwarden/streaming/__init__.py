"""Structured Streaming versions of the loads and rules, exact even for arbitrarily late data."""
