"""Helpers for comparing results, ignoring row order."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

import rollbook


def table(data_dir, name):
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def assert_rows_equal(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, including duplicates, in any order."""
    actual_counts = Counter(map(_hashable, df.collect()))
    expected_counts = Counter(map(_hashable, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} too many: {extra[:3]}; {len(missing)} lacking: {missing[:3]}"


def run_sql(statement, data_dir):
    """Run SQL in DuckDB against the tables in a data directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(query, spark, data_dir, package=rollbook):
    """Assert that the query returns the same columns and rows as the `.sql` file of the same name."""
    (sql_file,) = Path(package.__file__).parent.rglob(f"{query.__name__}.sql")
    columns, rows = run_sql(sql_file.read_text(encoding="utf-8"), data_dir)
    df = query(spark, data_dir)
    assert df.columns == columns
    assert_rows_equal(df, rows)


def read_parquet_as_text(folder):
    """Read all Parquet files under a folder into one string, to check for leaked values."""
    return "".join(
        str(pq.ParquetFile(file).read().to_pylist())
        for file in Path(folder).rglob("*.parquet")
    )


@contextmanager
def settings(spark, **values):
    """Temporarily override `spark.sql.` settings. Underscores in keyword names are replaced with dots."""
    overrides = {
        "spark.sql." + name.replace("_", "."): value for name, value in values.items()
    }
    originals = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in originals.items():
            spark.conf.set(name, value)


def force_large_data_plan(spark):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    return settings(
        spark, adaptive_coalescePartitions_enabled=False, autoBroadcastJoinThreshold=-1
    )


def _hashable(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_hashable, value))
    return "NaN" if value != value else value
