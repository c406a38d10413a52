"""Grouped least-squares linear regression."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chronocite.plans.rows import aggregate


def fit_lines(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Regress ``y`` on ``x`` per group, returning ``(*by, points, slope, intercept, r_squared)``.

    Rows with a null ``y`` are excluded from the fit, but their group still appears in the result.
    The fit is null if ``x`` is constant, and ``r_squared`` is also null if ``y`` is constant.
    """
    x_varies = (
        "min(x) FILTER (WHERE y IS NOT NULL) < max(x) FILTER (WHERE y IS NOT NULL)"
    )
    return aggregate(
        points,
        by,
        points="regr_count(y, x)",
        slope=f"if({x_varies}, if(min(y) < max(y), regr_slope(y, x), 0), NULL)",
        intercept=f"if({x_varies}, regr_intercept(y, x), NULL)",
        r_squared=f"if({x_varies} AND min(y) < max(y), regr_r2(y, x), NULL)",
    )
