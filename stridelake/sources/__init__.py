"""Declared schemas and readers/writers for the raw and derived tables."""
