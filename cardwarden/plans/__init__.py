"""Batch jobs that load the warehouse and build the fraud report."""
