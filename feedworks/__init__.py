"""feedworks: Spark jobs for delimited feeds, logs and keyed message streams.

The package is organised by role:

* ``sources``   -- readers and writers: tables, positional text, stored tables, JDBC, Kafka.
* ``functions`` -- column expressions (field parsing, prices, dates, user agents, tokens).
* ``operators`` -- reusable DataFrame operators (top-k, best per group, as-of rates,
  running totals, multiset differences, heavy hitters).
* ``plans``     -- the domain jobs for bids, flights, impressions, messages, logs and weather.
* ``streaming`` -- Structured Streaming versions of the jobs, with checkpointed state.

Every operator takes and returns DataFrames; column names are parameters.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
