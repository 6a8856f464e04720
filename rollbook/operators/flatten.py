"""Flatten nested columns of a known schema into top-level columns, preserving the row count."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rollbook.functions.sql import identifier


def spread_structs(df: DataFrame, separator: str = ".") -> DataFrame:
    """Flatten structs of any depth into one column per leaf field, named by its path and in schema order."""
    leaves = {
        ".".join(map(identifier, path)): separator.join(path)
        for path in _leaf_paths(df.schema)
    }
    return df.selectExpr(
        *(f"{leaf} AS {identifier(name)}" for leaf, name in leaves.items())
    )


def flatten_structs_and_arrays(df: DataFrame, separator: str = ".") -> DataFrame:
    """Like `spread_structs`, but also expand each array into one column per index, up to its maximum length.

    Computing the maximum lengths takes one scan of the array columns for each level of nested arrays.
    """
    df = spread_structs(df, separator)
    array_cols = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    if not array_cols:
        return df
    max_lengths = dict(
        zip(
            array_cols,
            df.agg(
                *(F.max(F.array_size(identifier(name))) for name in array_cols)
            ).first(),
        )
    )

    def expand_column(name: str) -> list[str]:
        if name not in max_lengths:
            return [identifier(name)]
        indexes = range(max_lengths[name] or 0)
        return [
            f"get({identifier(name)}, {n}) AS {identifier(f'{name}{separator}{n}')}"
            for n in indexes
        ]

    return flatten_structs_and_arrays(
        df.selectExpr(
            *(column for name in df.columns for column in expand_column(name))
        ),
        separator,
    )


def _leaf_paths(
    struct: StructType, parents: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    for field in struct:
        if isinstance(field.dataType, StructType):
            yield from _leaf_paths(field.dataType, (*parents, field.name))
        else:
            yield (*parents, field.name)
