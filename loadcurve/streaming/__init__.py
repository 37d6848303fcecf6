"""Streaming of the flight-load engine."""
