"""levelwatch: sensor level time-series analytics on Spark.

The library cleans station readings, resamples them onto a dense 5-minute grid,
builds lag, rolling and calendar features, labels future threshold exceedances,
splits chronologically, trains and compares Spark ML classifiers, scores live
readings into risk bands with a cooldown, and reports on model quality and on
drift between live and training data.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
built-ins, so Catalyst plans the work and it runs distributed.
"""

from levelwatch import schema

__all__ = ["schema"]
