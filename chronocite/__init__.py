"""Growth and distance analytics for dated citation graphs on Apache Spark."""

from chronocite.operators.snapshots import DatedGraph
from chronocite.years import Years

__all__ = ["DatedGraph", "Years"]
