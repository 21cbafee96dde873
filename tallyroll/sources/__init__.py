"""Data sources and sinks: the paginated service, the landing area, the store and databases."""
