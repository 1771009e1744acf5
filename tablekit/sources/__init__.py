"""Readers and writers: landed files, named tables, documents, databases and exports."""
