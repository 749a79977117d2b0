"""Device telemetry, differentially private statistics and regression on Apache Spark."""

__version__ = "0.1.0"
