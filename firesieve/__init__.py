"""firesieve: firewall-log analytics and intrusion detection on Spark.

The package turns raw ``key=value`` firewall log lines into typed tables,
zero-filled traffic counters, keyed detector state, alerts and notification
messages.  Every operator is a plain ``DataFrame -> DataFrame`` function built
from Spark SQL expressions, so Catalyst prunes columns, pushes filters into the
Parquet scan and plans the shuffles; the jobs in :mod:`firesieve.plans` wire the
operators to tables and sinks, and :mod:`firesieve.streaming` holds the
Structured Streaming forms.
"""

__version__ = "0.1.0"
