"""Data sources and sinks: tables, topics, landing files and working directories."""
