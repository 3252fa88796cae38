"""Staging models, the star schema and current-state chart models."""
