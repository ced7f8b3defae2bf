"""Readers for the payment export, the published lookups and workbook files."""
