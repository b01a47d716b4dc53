"""Readers and writers for input folders, published tables, the catalog, text files and databases."""
