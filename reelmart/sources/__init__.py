"""Data sources and sinks: files, the chart API, catalog tables and JDBC."""
