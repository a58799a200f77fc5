"""Data sources and sinks: CSV deliveries, the raw line archive and the warehouse."""
