"""panelcast: Spark-native operators for panels of daily price bars.

The package turns raw vendor bar deliveries into clean per-symbol series,
computes technical indicators and a cross-sectional market turbulence index,
cuts series into history/horizon samples, fits and applies multi-horizon
quantile forecasters, and scores forecasts against actual closes.

Every operator is a plain ``DataFrame -> DataFrame`` function; jobs in
``panelcast.plans`` wire them to tables on disk.

The few operators that run Python on executors (grouped pandas functions)
ship their code with the task: the package is registered for pickling by
value, so executors need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
