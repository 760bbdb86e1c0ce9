"""Reusable DataFrame transformations for loads, rules and reports."""
