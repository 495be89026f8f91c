"""Customer-retention analytics on Spark: profile, train, evaluate, score and target."""

import sys

from pyspark import cloudpickle

from stayward.roles import BANK, ColumnRoles
from stayward.session import build_session

__all__ = ["BANK", "ColumnRoles", "build_session"]

# Pickle task functions by value so that this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
