"""Data sources and sinks: files, deliveries, databases and the warehouse."""
