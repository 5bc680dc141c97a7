"""Sources for messages and snapshot dump lines."""
