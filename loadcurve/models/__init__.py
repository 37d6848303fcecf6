"""Models of the flight-load engine."""
