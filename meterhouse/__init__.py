"""A taxi trip warehouse on Spark: validated ingestion, medallion layers, reports and streaming."""

__version__ = "0.1.0"
