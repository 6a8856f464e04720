"""Count rows over a fixed list of categories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def category_counts(column: str, categories: Sequence[str]) -> list[Column]:
    """Return one aggregate per category, aliased to its name, that counts exact matches (0 if there are none)."""
    value = F.col(column)
    return [F.count_if(value == category).alias(category) for category in categories]


def count_categories(
    df: DataFrame, column: str, categories: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count, as `total`, for each `by` group and category. Other values are ignored.

    Missing categories get a zero count from the same aggregation, so no join or union is needed.
    """
    totals = df.groupBy(*by).agg(
        F.array(*category_counts(column, categories)).alias("totals")
    )
    totals_by_category = F.map_from_arrays(F.lit(list(categories)), "totals")
    return totals.select(*by, F.explode(totals_by_category).alias(column, "total"))
