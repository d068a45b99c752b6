"""Table I/O: declared schemas, CSV exports, scratch storage and upserts."""
