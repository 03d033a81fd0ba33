"""Sources and sinks: declared schemas, table loading, curated ingest and CSV export."""
