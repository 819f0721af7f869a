"""Sources and sinks: Parquet tables, CSV files, CSV text held in table cells."""
