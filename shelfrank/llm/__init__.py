"""Operators that prepare text, pages and vectors as training data for language models.

Every operator takes DataFrames, reads only the columns it is told to, and
returns a DataFrame.  Spark deals out and shuffles the rows; where built-in
expressions cannot express a step, tasks work on Arrow batches with numpy.
Stage results are stored under ``spark.checkpoint.dir``, so a lost executor
costs only the tasks it ran.
"""

import sys

from pyspark import cloudpickle

# functions of this package travel to the executors with the job, which need no installed copy of it
cloudpickle.register_pickle_by_value(sys.modules[__name__])
