"""Sources for reading messages and stored tables."""
