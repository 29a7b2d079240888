"""Readers, catalogue tables and file sinks."""
