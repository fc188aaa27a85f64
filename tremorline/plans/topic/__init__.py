"""Jobs that read from and write to the event message topic."""
