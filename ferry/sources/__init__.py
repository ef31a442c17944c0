"""Scans, declared-schema reads, key-range extraction and catalog discovery."""
