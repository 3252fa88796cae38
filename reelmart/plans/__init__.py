"""Batch jobs that modify the warehouse. Each is safe to rerun after a failure or interruption."""
