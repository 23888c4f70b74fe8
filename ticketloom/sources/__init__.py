"""Readers and writers: declared schemas, CSV, JSON, workbooks, exports and catalogs."""
