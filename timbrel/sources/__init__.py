"""Input schemas, raw data readers and output tables."""
