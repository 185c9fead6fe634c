"""Data sources and sinks: log files, the topic, the stores and recorded tables."""
