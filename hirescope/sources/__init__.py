"""Data sources and sinks: input tables, raw files, the warehouse and remote targets."""
