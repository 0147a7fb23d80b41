"""pulsewatch: machine liveness tracking on Spark.

Machines send small JSON heartbeats to a message log.  This package reads
those logs (as stored tables or as streams), works out when each machine is
initializing, healthy or silent, publishes only the status changes, and
offers the reports a fleet operator needs on top of that: latest beats,
current status, outages, availability, gap statistics and log health.

Everything is expressed with the public DataFrame and Structured Streaming
APIs so that Catalyst plans it and the work is spread over the cluster.
"""

from pulsewatch.schemas import HEALTHY, INITIALIZING, UNHEALTHY

__all__ = ["HEALTHY", "INITIALIZING", "UNHEALTHY"]
