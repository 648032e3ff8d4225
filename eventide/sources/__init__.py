"""Readers for the event feeds (as tables and as streams) and writers for job outputs."""
