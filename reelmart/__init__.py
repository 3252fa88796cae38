"""Spark ETL that loads box-office charts and movie details from API responses to a star schema."""
