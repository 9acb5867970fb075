"""A layered data lake on Spark: raw snapshots, trusted tables, a star-schema mart, features."""

__version__ = "0.1.0"
