"""Process mining on hospital event logs with Apache Spark.

An event log has one row per timed procedure of an encounter: ``seq``, ``case_id``, ``activity``,
``start_ts`` and ``end_ts``. Timestamps are ``timestamp_ntz`` values in UTC, so results do not depend on
the session time zone.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
