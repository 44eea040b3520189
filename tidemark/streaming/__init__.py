"""Structured Streaming jobs over the tick feed: ingest, signals, ledger and alert sinks."""
