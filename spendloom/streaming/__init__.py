"""Structured Streaming jobs for the live transaction feed and uploaded statements."""
