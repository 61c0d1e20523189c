"""Data sources and sinks: feeds, CSV uploads and persisted tables."""
