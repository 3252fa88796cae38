"""Data quality audits for the feeds and warehouse. They report issues without blocking loads."""
