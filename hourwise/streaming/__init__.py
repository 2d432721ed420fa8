"""Structured Streaming jobs: the continuous hourly report and the topic scan."""
