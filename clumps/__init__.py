"""clumps: clustering of large point tables on Apache Spark.

CURE (scattered, shrunk representatives over a single-linkage clustering
of a hash sample), distributed single linkage, k-means followed by
median-linkage merging of the centres, cost and silhouette sweeps for
choosing k, and the sampling, assignment, centroid and squared-error
operators these are built from. Operators take and return DataFrames.
"""

from pyspark import cloudpickle

from clumps.operators import boxes as _boxes
from clumps.operators import chunks as _chunks
from clumps.operators import kernels as _kernels
from clumps.operators import planar as _planar

# Python workers receive the NumPy kernels by value, so they run even when
# the package is not installed on the executors.
for _module in (_kernels, _chunks, _planar, _boxes,):
    cloudpickle.register_pickle_by_value(_module)

__version__ = "0.1.0"
