"""A card transaction warehouse and fraud data mart built on Spark."""

__version__ = "0.1.0"
