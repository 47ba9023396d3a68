"""Training-data preparation on Spark: cleaning, deduplicating, mixing, counting and packing text."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with each job, so it needs no installation there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
