"""Schemas, table readers and writers, report export and model bundles."""
