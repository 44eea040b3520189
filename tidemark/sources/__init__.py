"""Readers, writers and parsers: tick CSV files, per-ticker close stores, vendor quote
messages, the instrument master, account parameters and portfolio documents."""
