"""Operators: DataFrame-in, DataFrame-out jobs over the ticketing tables."""
