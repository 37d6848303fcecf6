"""Operators of the flight-load engine."""
