"""A Spark data mart for media catalogs: cleaning, a star schema, reports, change feeds and models."""

__version__ = "0.1.0"
