"""Sinks for table changes and outgoing messages."""
