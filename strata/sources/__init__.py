"""Readers for landed tables, files, CSV folders and API responses."""
