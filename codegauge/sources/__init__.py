"""Readers of the input tables and the selection of source files and reports."""
