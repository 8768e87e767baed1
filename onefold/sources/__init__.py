"""Sources and sinks: input schemas, Parquet and CSV readers, and the output table store."""
