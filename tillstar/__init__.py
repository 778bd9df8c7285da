"""A retail data warehouse on Spark: from raw CSV feeds to a star schema, reports and models."""

__version__ = "0.1.0"
