"""Row-level access to the event log: its fields, parameters and derived measures."""
