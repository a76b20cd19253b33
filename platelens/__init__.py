"""platelens: label-driven food analytics on Spark.

A keyword vocabulary of food labels drives four batch products and one stream:

* a nutrient profile per label (mean measures and the calorie range),
* the best-rated places per label, with every tie kept,
* up to five recipe cards per label, extracted from a table of crawled HTML,
* per photo request, all three answers for the label the annotation service gave,
* the same answers computed continuously from the request stream.

Every operator is a ``DataFrame -> DataFrame`` transformation on Spark's public
API; column names are parameters, so the operators also run on other tables.
The ``plans`` package wires them into jobs that read a folder of Parquet tables.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run in Python workers (page parsing, model inference) are
# shipped by value with each task, so executors need not have this package
# installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
