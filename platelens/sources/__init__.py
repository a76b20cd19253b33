"""Readers and writers: declared table schemas, CSV/JSON/binary scans, and table sinks."""
