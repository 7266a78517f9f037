"""PySpark batch and streaming analytics for the event logs of an online school."""

__version__ = "0.1.0"
