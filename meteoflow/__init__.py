"""meteoflow: station-observation analytics on Apache Spark.

Decodes keyed JSON readings from a topic, validates and enriches them, grades
them against alert rules, keeps current / history / alert tables, runs data
quality and freshness checks, and answers dashboard and report queries.  Every
operator is a DataFrame -> DataFrame function so that backfills and Structured
Streaming micro-batches share one implementation.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions run by Python workers (pandas batch functions) are shipped with the
# task, so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
