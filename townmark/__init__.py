"""Resolve free-text city names to stable place codes with Spark."""

__version__ = "0.1.0"
