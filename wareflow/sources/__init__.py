"""Readers and writers: input tables, the versioned warehouse store, CSV landing, JDBC."""
