"""Record sources and sinks: topics, text files and persisted tables."""
