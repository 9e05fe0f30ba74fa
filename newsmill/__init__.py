"""Spark jobs that turn deliveries of multilingual news articles into quarterly statistics."""

__version__ = "0.1.0"
