"""Readers for raw feeds and stored tables, and the warehouse folder."""
