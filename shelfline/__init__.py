"""Load stock sheets and curate product feeds with Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few task-side helpers by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
