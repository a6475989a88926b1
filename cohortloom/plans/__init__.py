"""Feature-table jobs described by a JSON spec."""
