"""Structured Streaming ingest into the keyed paper table and live reports."""
