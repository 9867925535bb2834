"""Strike zone geometry, in feet from the catcher's perspective."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewise.functions.columns import ColumnOrName, as_column


class Interval(NamedTuple):
    """A closed interval on one axis."""

    low: float
    high: float

    def holds(self, value: ColumnOrName) -> Column:
        """Check whether the interval contains the value."""
        return as_column(value).between(self.low, self.high)

    def point(self, index: ColumnOrName, num_points: int) -> Column:
        """Return the coordinate at zero-based `index` on a grid of `num_points` evenly spaced points."""
        return self.low + (self.high - self.low) * as_column(index) / (num_points - 1)

    def nearest_point(self, value: ColumnOrName, num_points: int) -> Column:
        """Return the nearest grid point's index. Outside the interval, it can be negative or at least `num_points`."""
        points_per_foot = (num_points - 1) / (self.high - self.low)
        return F.floor((as_column(value) - self.low) * points_per_foot + 0.5)


# The nominal zone: the width of the plate, from the knees to the chest of a typical batter.
ZONE_SIDE = Interval(-0.71, 0.71)
ZONE_HEIGHT = Interval(1.5, 3.5)

# Grid bounds and points per axis for zone maps.
GRID_SIDE = Interval(-2.0, 2.0)
GRID_HEIGHT = Interval(0.5, 4.5)
GRID_POINTS = 60


def in_nominal_zone(
    side: ColumnOrName = "plate_loc_side", height: ColumnOrName = "plate_loc_height"
) -> Column:
    """Check whether a pitch location is inside the nominal strike zone."""
    return ZONE_SIDE.holds(side) & ZONE_HEIGHT.holds(height)
