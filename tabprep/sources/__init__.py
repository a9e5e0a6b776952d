"""Readers and writers for record tables, parameter tables, CSV and fitted state."""
