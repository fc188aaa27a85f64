"""Map layers and spatial joins of events with towns and monitored zones."""
