"""Declared schemas, schema-checked readers, ingest jobs and sinks."""
