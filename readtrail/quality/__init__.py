"""Data quality audits and repairs for the event log."""
