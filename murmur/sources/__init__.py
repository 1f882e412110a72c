"""Sources and sinks: table scans, the topic, the id ledger, the result table."""
