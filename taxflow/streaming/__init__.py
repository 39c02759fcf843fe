"""Incremental jobs over landed deliveries with Structured Streaming."""
