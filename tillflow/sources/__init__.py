"""Data sources and sinks: exports, topics, directories and tables."""
