"""Whole jobs (source analysis, report import, test import) and their summaries."""
