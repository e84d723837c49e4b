"""Readers and writers: typed table scans, landed JSON payloads, listing
pages, JDBC and the append / snapshot sinks."""
