"""Data sources and sinks: deliveries, raw files, lake tables and the catalog."""
