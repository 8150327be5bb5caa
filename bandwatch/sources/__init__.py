"""Readers of landed tables, record logs and rule tables, and record destinations."""
