"""MLlib models for the daily chart, trained before a split date and scored from that date on."""
