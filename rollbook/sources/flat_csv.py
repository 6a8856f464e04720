"""CSV directories with any number of columns. Values round-trip unchanged, except that nulls become empty strings.

Each row is a single array of cells, because Spark's CSV source would need one plan column per cell.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.delimited import join_cells, split_cells, split_rows
from rollbook.functions.sql import string_array_literal
from rollbook.operators.ordering import row_index_in_partition
from rollbook.sources.storage import Location

# Quoted line breaks make a CSV file unsplittable, so part files are kept small enough to be read whole.
CELLS_PER_PART = 1_000_000


def write_csv(
    df: DataFrame,
    header: Sequence[str],
    path: str,
    cells_per_part: int = CELLS_PER_PART,
) -> None:
    """Overwrite `path` with the array column `cells` as CSV. Every part file starts with the header."""
    rows_per_part = max(1, cells_per_part // len(header))
    header_line = F.when(
        row_index_in_partition() % rows_per_part == 0,
        join_cells(F.expr(string_array_literal(header))),
    )
    lines_df = df.select(F.explode(F.array(join_cells(F.col("cells")))).alias("line"))
    # The explode forces row indexes to be computed per task. Spark would index a local relation before partitioning it.
    lines_df = lines_df.select(F.concat_ws("\n", header_line, "line").alias("line"))
    lines_df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_part).text(
        path, "none", lineSep="\n"
    )
    output_dir = Location(df.sparkSession, path)
    for name in output_dir.names():
        if name.endswith(".txt"):
            (output_dir / name).move_to(output_dir / f"{name.removesuffix('.txt')}.csv")


def explode_csv_cells(files_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode the CSV text in `body` into one row per `cell`, with a 1-based `position` and a `heading` flag."""
    lines_df = files_df.select(
        *keep_cols, F.posexplode(split_rows(F.col("body"))).alias("row", "line")
    )
    cells_df = lines_df.select(
        *keep_cols, "row", F.posexplode(split_cells(F.col("line")))
    )
    return cells_df.selectExpr(
        *keep_cols, "pos + 1 AS position", "row = 0 AS heading", "col AS cell"
    )
