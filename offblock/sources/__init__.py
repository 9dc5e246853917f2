"""Flight data sources and result storage."""
