"""Structured Streaming ingestion of stage reports and profile submissions."""
