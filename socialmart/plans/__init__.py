"""Jobs that read sources and write the warehouse, and the runnable report queries."""
