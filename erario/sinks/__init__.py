"""Data sinks: keyed tables in Parquet or a relational database, and the loader that writes to them."""
