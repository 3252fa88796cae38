"""Structured Streaming jobs that update tables incrementally as files arrive.

Late data is always processed, so no job uses a watermark. Any state that grows with the data is
kept in the target tables rather than the state store, and every micro-batch is idempotent.
A table and its checkpoint are stored in the same warehouse and must be kept or dropped together.
"""
