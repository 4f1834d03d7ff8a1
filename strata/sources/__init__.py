"""Readers and writers: landed files, broker envelopes, CSV folders, database extracts, sinks."""
