"""Table schemas, typed loading and writing of the ticketing tables."""
