"""Operators over the star: measures, time intelligence and join helpers."""
