"""Data sources and sinks: feeds, CSV files, the warehouse and scratch tables."""
