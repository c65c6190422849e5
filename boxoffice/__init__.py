"""boxoffice: analytics, bulk changes and streams for an event-ticketing platform on Spark.

Every operator takes DataFrames (usually a :class:`boxoffice.sources.tables.Tables` bundle)
and returns DataFrames, so Catalyst plans each job as a whole.
"""

from boxoffice.sources.tables import Tables

__all__ = ["Tables"]
