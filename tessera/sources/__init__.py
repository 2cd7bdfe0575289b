"""Readers with declared schemas, validation with quarantine, and sinks."""
