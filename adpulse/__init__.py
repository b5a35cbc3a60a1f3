"""adpulse: Spark jobs for mobile-advertising logs.

Raw comma-separated ad logs become a typed 85-column table; reports count
requests, impressions, clicks, bids, wins and spend by location, carrier,
network, device type, OS, app and channel; every event gets a user id and
audience tags, including the business areas around its coordinates.

Everything is a function from DataFrames to DataFrames built from Spark's own
expressions, so Catalyst prunes columns, pushes filters and plans partial
aggregation.
"""

__version__ = "0.1.0"
