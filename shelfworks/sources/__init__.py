"""Storage backends for tables and messages: Parquet folders, databases and topics."""
