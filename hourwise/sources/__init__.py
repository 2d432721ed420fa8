"""Readers for the topic, landed CSV files and stored tables, in batch or as streams."""
