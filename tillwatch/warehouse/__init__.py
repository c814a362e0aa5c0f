"""Warehouse storage layer and load steps."""
