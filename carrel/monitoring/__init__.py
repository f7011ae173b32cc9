"""Health metrics for the web handlers, computed from the call timing feed."""
