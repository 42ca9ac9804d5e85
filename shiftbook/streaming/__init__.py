"""Streaming jobs that incrementally update tables from punch files."""
