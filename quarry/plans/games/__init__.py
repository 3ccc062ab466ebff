"""Crawled game API records: flatten nested details and review batches; rankings."""
