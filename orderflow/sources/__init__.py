"""Readers for tables, topics and relational stores."""
