"""Readers: given tables with declared schemas, typed control tables, SQL access."""
