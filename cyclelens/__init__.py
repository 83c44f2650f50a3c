"""Manufacturing analytics on Spark: from raw telemetry to production cycles, labels and detectors."""

__version__ = "0.1.0"
