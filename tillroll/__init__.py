"""tillroll: a Spark-native daily sales warehouse.

Dirty order lines land as text. The library cleans them, computes net
revenue, loads a date-partitioned fact table in which any day or range of
days can be rerun without double counting, keeps two daily rollups in step,
and serves report datasets, quality gates and data-profiling views, all as
Spark DataFrame plans.
"""

__version__ = "0.1.0"
