"""Readers for raw tables and writers for tables, exports and intermediate results."""
