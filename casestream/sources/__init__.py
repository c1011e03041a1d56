"""Readers with declared schemas and writers for study outputs."""
