"""Job-market analytics on Spark: build a validated star schema and reports from stored search results."""

__version__ = "0.1.0"
