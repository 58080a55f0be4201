"""A Spark data mart for observations that builds a star schema and reporting views from fetch logs and CSV payloads."""

__version__ = "0.2.0"
