"""Table sources and sinks: Parquet folders, databases, text files and the warehouse."""
