"""Readers and writers for the upload tables, CSV files and the event-log store."""
