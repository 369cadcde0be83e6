"""Readers for the input tables, landed feed pages and status documents."""
