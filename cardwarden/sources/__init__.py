"""Readers for the daily feeds and the files in office drop folders."""
