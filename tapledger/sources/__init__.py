"""Sources and sinks: the paginated API, the landing folder and stored tables."""
