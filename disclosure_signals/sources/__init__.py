"""Sources and sinks: table loading, Bronze files, feed documents, layered Parquet tables."""
