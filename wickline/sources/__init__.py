"""Readers for raw tables, API responses and feed messages, and storage for output tables."""
