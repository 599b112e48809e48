"""Column expressions for embedding vectors."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    get,
    lit,
    size,
    sort_array,
    sqrt,
)

DIMENSIONS = 32


def is_usable(vector: Column | str, dimensions: int = DIMENSIONS) -> Column:
    """Check whether a vector is nonzero and has exactly ``dimensions`` elements, all finite. Never returns null."""
    # Spark sorts null below and NaN above every number, so checking the two extremes is sufficient.
    low = get(sort_array(vector), 0)
    high = array_max(vector)
    is_finite = (low > float("-inf")) & (high < float("inf"))
    return coalesce(
        (size(vector) == dimensions) & is_finite & ((low != 0) | (high != 0)),
        lit(False),
    )


def l2_norm(vector: Column | str) -> Column:
    """Compute a vector's Euclidean norm in double precision."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))
