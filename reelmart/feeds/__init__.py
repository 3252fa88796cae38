"""Validation and type casting for feed data. Transformations only; nothing is persisted."""
