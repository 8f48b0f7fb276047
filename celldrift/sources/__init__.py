"""Sources and sinks: table schemas, JSON records, partitioned tables and file exports."""
