"""An insurance data warehouse on Spark: history, facts, dashboards, quality checks and reports."""

__version__ = "0.1.0"
