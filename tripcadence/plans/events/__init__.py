"""Jobs that match customers with calendar events."""
