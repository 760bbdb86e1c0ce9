"""A daily card data warehouse and fraud report built on PySpark."""

__version__ = "0.1.0"
