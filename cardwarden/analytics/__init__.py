"""Fraud investigation reports built on the warehouse."""
