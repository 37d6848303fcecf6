"""Plans of the flight-load engine."""
