"""Readers and writers: warehouse tables, the tag catalog, delimited text and JDBC."""
