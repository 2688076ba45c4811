"""Readers, range scans, stored tables and file sinks."""
