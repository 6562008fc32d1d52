"""Data I/O: explicit schemas, file formats, scratch storage and tables with upsert support."""
