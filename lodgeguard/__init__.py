"""lodgeguard: hotel-booking validation and topic processing on Apache Spark.

The library validates hotel bookings against the hotels published on a message
topic: it measures the days between consecutive check-ins at each hotel, removes
every booking of a published hotel that has a gap inside a configurable band,
reports the remaining bookings by country and city, and writes them partitioned
by check-in year.  It also decodes, summarises and exports raw topic messages.

Every operator is a plain function from DataFrames to a DataFrame, built only
from Spark's own relational operators so that Catalyst can prune, push down and
plan them, and so that the work stays on the executors.
"""

__version__ = "0.1.0"
