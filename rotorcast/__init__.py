"""rotorcast: motor telemetry and predictive maintenance on Spark.

The library decodes binary sensor payloads into a keyed long-format telemetry
table, scores each motor's readings with a saved random forest, debounces
persistent faults into maintenance alerts, and trains and exports the forests.
Every step is a DataFrame function; the query-level jobs in ``rotorcast.plans``
and ``rotorcast.streaming`` compose them over the stored tables.
"""

from rotorcast.config import FEATURES, GATEWAY_FEATURES

__all__ = ["FEATURES", "GATEWAY_FEATURES"]
