"""Sources and sinks: declared raw schemas, Parquet and CSV readers, and the layered warehouse."""
