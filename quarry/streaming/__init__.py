"""Structured Streaming jobs: continuously maintained dimensions and reports."""
