"""Readers for stored tables, landed feeds and yearly zip archives."""
