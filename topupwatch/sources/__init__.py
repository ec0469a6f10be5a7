"""Data sources: log files, broker messages, the province file and archives of captured tables."""
