"""Structured Streaming jobs that keep state tables and replicas current."""
