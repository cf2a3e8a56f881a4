"""Sources and sinks: raw table reads, CSV and JSON pages, table writes and load jobs."""
