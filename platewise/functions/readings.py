"""Column expressions for numeric measurements: missing-value checks, binning and order-preserving bucketing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewise.functions.columns import ColumnOrName, as_column

# Buckets per factor of e. All doubles fit in fewer than 750,000 coarse buckets, a coarse bucket spans 2**20 fine ones,
# and a fine bucket contains at most 2**25 distinct doubles. These bounds hold for any data distribution or volume.
COARSE_BUCKETS = 2**8
FINE_BUCKETS = 2**28

# Exclusive bounds on the natural logarithm of any positive, finite double.
_LEAST_LOG, _GREATEST_LOG = -746.0, 710.0


def is_missing(value: ColumnOrName) -> Column:
    """Check whether the value is null or NaN."""
    return F.isnull(value) | F.isnan(value)


def is_finite(value: ColumnOrName) -> Column:
    """Check whether the value is finite; false for null and NaN."""
    return F.isnotnull(value) & (F.abs(value) < math.inf)


def log_bucket(value: ColumnOrName, resolution: int) -> Column:
    """Return the value's log-scale bucket index, which is monotonically non-decreasing in the value.

    Buckets allow range partitioning across tasks without sampling the data first. Zero has its own bucket.
    """
    double_value = as_column(value).cast("double")
    log_magnitude = (
        F.least(F.ln(F.abs(double_value)), F.lit(_GREATEST_LOG)) - _LEAST_LOG
    )
    return F.floor(F.signum(double_value) * log_magnitude * resolution)


def bin_index(value: Column, edges: Column, edge_count: int) -> Column:
    """Return the number of ascending bin edges strictly below the value. A value on an edge falls in the lower bin."""
    candidate_bins = (
        F.when(F.get(edges, index) < value, index + 1)
        for index in reversed(range(edge_count))
    )
    return F.coalesce(*candidate_bins, F.lit(0))
