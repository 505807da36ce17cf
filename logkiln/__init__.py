"""Web access-log processing on Spark: from rotated text files to marts and reports."""

__version__ = "0.2.0"
