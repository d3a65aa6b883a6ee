"""Readers and writers for spreadsheet and CSV exports, saved tables and incremental tables."""
