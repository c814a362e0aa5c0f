"""Readers and writers for data outside the warehouse: files, spreadsheets and databases."""
