"""Where results go: catalog tables, exactly-once batch commits, the event-log writer and
file-system helpers."""
