"""tablefit: train, score and inspect classic models directly on Spark tables.

The library covers one-feature and multi-feature linear regression by gradient
descent (full batch or mini-batch), one-feature binary logistic regression, and
Lloyd's k-means from stored starting centroids, together with the loading,
deduplication, validation and quarantine of raw observation tables, repeatable
sampling, synthetic stand-in datasets and streaming ingestion.

Every pass over observation rows is a DataFrame query planned by Catalyst.
The driver only ever holds model parameters and per-dataset summaries whose
size is fixed by the catalogue (number of starts, clusters and features),
never rows.
"""

from pyspark import cloudpickle as _cloudpickle

import tablefit as _self

# Functions shipped to Python workers (pandas UDF bodies) are pickled by value,
# so executors do not need the package installed on their path.
_cloudpickle.register_pickle_by_value(_self)

__all__ = ["functions", "operators", "plans", "sources", "sinks", "streaming"]
