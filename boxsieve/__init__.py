"""Online feature selection by class value ranges (rough hypercuboids), on Spark.

Terminology used throughout the package:

* An *object* is a labelled row, a *class* is a label and a *feature* is a numeric column.
* A class's *range* on a feature is the closed interval from its minimum to its maximum value.
* For a given feature set, an object *matches* each class whose ranges contain all its non-missing
  values. Its *mask* has one bit set per matching class. An object always matches its own class.
* An object that matches exactly one class is *positive*; the others form the *boundary*.
* The *dependency* of a feature set is the fraction of positive objects. A feature's *relevance* is
  the dependency of the set containing only that feature.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the helpers that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
