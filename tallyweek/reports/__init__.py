"""Text reports. Messages are column expressions, so a single query plan renders them for all brands."""
