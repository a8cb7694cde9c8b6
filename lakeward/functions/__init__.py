"""Column-level helpers: text cleaning and character checks, UTC dates, and the fields of event-log details."""
