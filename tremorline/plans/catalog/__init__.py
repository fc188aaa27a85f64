"""Jobs that load, maintain, validate and export the stored event table."""
