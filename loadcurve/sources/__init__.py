"""Sources of the flight-load engine."""
