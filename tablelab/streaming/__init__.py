"""Structured Streaming jobs: upload ingest, metric upserts, preprocessing
activity and appending newly arrived cleaned rows."""
