"""Readers and writers for raw fund tables, landed feeds and the processed layer."""
