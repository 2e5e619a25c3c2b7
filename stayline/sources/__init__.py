"""Readers for tables, raw exports and request logs, and writers for tables and reports."""
