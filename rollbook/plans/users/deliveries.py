"""Transform individually delivered records that are already parsed into a `person` struct."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.passwords import (
    DEFAULT_COST,
    DEMO_COST,
    bcrypt_hash,
    is_hashable,
)
from rollbook.functions.sql import identifier, string_array_literal
from rollbook.model import PASSWORD, PUBLIC_FIELDS, Field
from rollbook.operators.flatten import flatten_structs_and_arrays, spread_structs
from rollbook.operators.ordering import add_row_numbers
from rollbook.session import get_task_count
from rollbook.sources.scratch import Scratch
from rollbook.sources.tables import read_input, read_users, write_table

_DELIVERY_COLUMNS = ("record_id", "users_id", "load_date", "fetched_at")


def select_user_columns(
    records: DataFrame, fields: Sequence[Field] = PUBLIC_FIELDS
) -> DataFrame:
    """Select the delivery metadata and the `person` fields, aliased to their users table column names."""
    field_exprs = (
        f"person.{field.path} AS {field.column}"
        for field in fields
        if field.column not in _DELIVERY_COLUMNS
    )
    return records.selectExpr(*_DELIVERY_COLUMNS, *field_exprs)


def with_surrogate_keys(records: DataFrame, users: DataFrame) -> DataFrame:
    """Add `date_insertion` and a sequential `id` in arrival order, starting after the users table's maximum id."""
    max_id = users.agg(F.max("id")).first()[0] or 0
    numbered = add_row_numbers(
        records, ["load_date", "fetched_at", "record_id"], "id", start=max_id + 1
    )
    return numbered.withColumn("date_insertion", F.col("load_date"))


def write_with_hashed_passwords(
    records: DataFrame, path: str, cost: int = DEFAULT_COST
) -> DataFrame:
    """Deduplicate records by `record_id`, hash their passwords, write them to a new table and return it.

    `password_status` is 'hashed', 'missing', or 'rejected' if bcrypt cannot hash the password.
    """
    password = F.col("person")[PASSWORD.path]
    status = (
        F.when(password.isNull(), "missing")
        .when(is_hashable(password), "hashed")
        .otherwise("rejected")
    )
    # Repartition explicitly: Spark sizes tasks by bytes, which does not reflect the CPU cost of hashing.
    deduplicated = records.dropDuplicates(["record_id"]).repartition(
        get_task_count(records.sparkSession)
    )
    hashed = deduplicated.withColumns(
        {
            "password_status": status,
            "person": F.col("person").withField(
                PASSWORD.path, bcrypt_hash(password, cost)
            ),
        }
    )
    return write_table(hashed, path)


def flatten_structs(
    spark: SparkSession, data_dir: str, separator: str = "_"
) -> DataFrame:
    """Flatten each delivered record's `person` struct into one column per leaf field."""
    return spread_structs(
        read_input(spark, data_dir, "user_records").select("record_id", "person.*"),
        separator,
    )


def flatten_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records' arrays as indexed columns. The column count varies, so return them as `header` and `cells`."""
    arrays = read_input(spark, data_dir, "user_records").select(
        "record_id", "tag_list", "device_list"
    )
    flattened = write_table(
        flatten_structs_and_arrays(arrays), Scratch(spark, "wide-lists").path
    )
    header = flattened.columns[1:]
    cells_expr = f"CAST(array({', '.join(map(identifier, header))}) AS array<string>)"
    return flattened.selectExpr(
        "record_id",
        f"{string_array_literal(header)} AS header",
        f"{cells_expr} AS cells",
    )


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign delivered records the insertion dates and surrogate keys they would get in the users table."""
    records = read_input(spark, data_dir, "user_records").select(*_DELIVERY_COLUMNS)
    return with_surrogate_keys(records, read_users(spark, data_dir)).select(
        "id", "record_id", "users_id", "date_insertion"
    )


def hash_passwords(
    spark: SparkSession, data_dir: str, cost: int = DEMO_COST
) -> DataFrame:
    """Write the delivered records with hashed passwords and return each hash with its status, prefix and length."""
    stored = write_with_hashed_passwords(
        read_input(spark, data_dir, "user_records"), Scratch(spark, "hashed").path, cost
    )
    return stored.selectExpr(
        "record_id",
        "password_status AS status",
        "person.password AS password_hash",
        "left(person.password, 7) AS hash_prefix",
        "length(person.password) AS hash_length",
    )
