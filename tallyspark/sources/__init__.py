"""Readers for landed tables, CSV exports, bot updates and document folders."""
