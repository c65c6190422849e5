"""Structured Streaming jobs: bookings and door scans as they arrive, running daily sales,
and the request-log rate check."""
