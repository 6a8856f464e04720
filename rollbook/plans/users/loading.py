"""Load snapshots into the users table: validate records, cast fields, hash passwords and assign dates and ids."""

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import variants
from rollbook.functions.passwords import DEFAULT_COST, DEMO_COST, bcrypt_hash
from rollbook.model import (
    INT,
    LONG,
    PASSWORD,
    REQUIRED_PATHS,
    USER_FIELDS,
    USERS_SCHEMA,
    schema,
)
from rollbook.operators.documents import parse_documents, project_fields
from rollbook.operators.groups import collect_distinct_dates
from rollbook.operators.ordering import (
    assign_contiguous_ids,
    repartition_by_sampled_range,
)
from rollbook.plans.snapshots.quarantine import (
    read_quarantine,
    rejected_payload,
    screen_records,
    write_quarantine,
)
from rollbook.session import get_python_task_count, run_concurrently
from rollbook.sources.numbered_table import Load, NumberedTable
from rollbook.sources.scratch import Scratch
from rollbook.sources.tables import read_responses, read_users

# The users schema plus lineage columns: each row's source response and its position in that response.
USERS_WITH_LINEAGE_SCHEMA = schema(USERS_SCHEMA, response_id=LONG, pos=INT)
# Every valid record has this key, so counting its occurrences estimates the number of records in a body.
_RECORD_MARKER = '"crypto"'
# A bcrypt hash takes 2 ** cost key setups. This budget is about 15 seconds of work on one core.
_KEY_SETUPS_PER_TASK = 160_000


class OnReject(Enum):
    """How a load handles an incomplete record."""

    SKIP_RECORD = "skip-record"
    SKIP_DOCUMENT = "skip-document"
    FAIL = "fail"


class RejectedInputError(ValueError):
    """Raised under `OnReject.FAIL` after invalid documents or records have been quarantined."""


def get_users_table(
    spark: SparkSession, path: str, traced: bool = False
) -> NumberedTable:
    """Return the users table at `path`, with the standard 54 columns or, if `traced`, `USERS_WITH_LINEAGE_SCHEMA`."""
    return NumberedTable(
        spark,
        path,
        USERS_WITH_LINEAGE_SCHEMA if traced else USERS_SCHEMA,
        "date_insertion",
    )


def summarize_users_by_response(users: DataFrame) -> DataFrame:
    """Return (load_date, response_id, users, first_id, last_id) per source response. Requires lineage columns."""
    by_response = users.groupBy(
        F.col("date_insertion").alias("load_date"), "response_id"
    )
    return by_response.agg(
        F.count("*").alias("users"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )


@dataclass(frozen=True)
class UserLoader:
    """Loads responses (response_id, load_date, body), assigning ids in order of load date, response and position.

    Records are not deduplicated, so a user in two snapshots gets two rows. Loads are idempotent by `name`:
    a load that has already completed is skipped.
    """

    table: NumberedTable
    quarantine: str
    cost: int = DEFAULT_COST
    on_reject: OnReject = OnReject.SKIP_RECORD

    def append(self, responses: DataFrame, name: str) -> Load:
        """Append the valid records, leaving existing rows unchanged."""
        return self._load(responses, name, self.table.append)

    def replace_dates(self, responses: DataFrame, name: str) -> Load:
        """Load the valid records, overwriting the existing rows for their dates."""
        return self._load(responses, name, self.table.replace_dates)

    def replace_responses(
        self, responses: DataFrame, name: str, replaced: DataFrame
    ) -> Load:
        """Load the valid records and delete rows matching `replaced` (load_date, response_id). Requires lineage columns."""
        replaced_keys = replaced.selectExpr(
            "load_date AS date_insertion", "response_id"
        )

        def drop_replaced_rows(existing: DataFrame) -> DataFrame:
            return existing.join(replaced_keys, replaced_keys.columns, "left_anti")

        if dates := collect_distinct_dates(replaced, "load_date"):
            return self._load(
                responses,
                name,
                partial(
                    self.table.replace_rows, dates=dates, survivors=drop_replaced_rows
                ),
            )
        return self.append(responses, name)

    def prepare(self, responses: DataFrame, name: str, scratch: Scratch) -> DataFrame:
        """Quarantine rejected input and return the valid rows with ids starting at 1, without modifying the table."""
        # Materialise after hashing so it runs only once and no plaintext password is written, even to scratch.
        staged_rows = scratch.hold(self._typed_and_hashed(responses))
        valid_users = staged_rows.filter("reason IS NULL").drop(
            "reason", "missing", "payload"
        )
        numbered, _ = run_concurrently(
            self.table.spark,
            lambda: assign_contiguous_ids(valid_users, "id"),
            lambda: write_quarantine(staged_rows, self.quarantine, name),
        )
        if (
            self.on_reject is OnReject.FAIL
            and not staged_rows.filter("reason IS NOT NULL").isEmpty()
        ):
            raise RejectedInputError(
                f"load {name!r} has rejects; see {self.quarantine}"
            )
        return numbered.withColumnRenamed("load_date", "date_insertion")

    def _load(
        self, responses: DataFrame, name: str, write: Callable[[DataFrame, str], Load]
    ) -> Load:
        with Scratch(self.table.spark, "load") as scratch:
            return self.table.finished(name) or write(
                self.prepare(responses, name, scratch), name
            )

    def _typed_and_hashed(self, responses: DataFrame) -> DataFrame:
        """Validate, cast and hash records, using one shuffle to balance the hashing and order rows for id assignment.

        Rejected rows sort last in each partition so they leave no gaps in the ids of valid rows.
        """
        validate = (
            _validate_documents_strict
            if self.on_reject is OnReject.SKIP_DOCUMENT
            else screen_records
        )
        records = (
            self._deal_out(
                validate(parse_documents(responses, for_text=True)), responses
            )
            .sortWithinPartitions(
                F.isnotnull("reason"), "load_date", "response_id", "pos"
            )
            .withColumns(
                {
                    "payload": rejected_payload(),
                    "record": F.expr("IF(reason IS NULL, record, NULL)"),
                }
            )
        )
        users = project_fields(records.drop("body"), USER_FIELDS, stand_ins=True)
        hashed = users.withColumn(
            PASSWORD.column, bcrypt_hash(F.col(PASSWORD.column), self.cost)
        )
        return hashed.withColumn("id", F.monotonically_increasing_id())

    def _deal_out(self, records: DataFrame, responses: DataFrame) -> DataFrame:
        """Range-partition records evenly, estimating counts without parsing. A large response may span partitions."""
        spark = self.table.spark
        estimated_count = F.greatest(
            F.regexp_count("body", F.lit(_RECORD_MARKER)), F.lit(1)
        )
        with Scratch(spark, "page-sizes") as scratch:
            record_counts = scratch.hold(
                responses.select(
                    "load_date", "response_id", estimated_count.alias("records")
                )
            )
            estimated_total = record_counts.agg(F.sum("records")).first()[0] or 0
            range_keys = record_counts.selectExpr(
                "load_date", "response_id", "explode(sequence(0, records - 1)) AS pos"
            )
            num_partitions = get_python_task_count(
                spark, estimated_total, _KEY_SETUPS_PER_TASK / 2**self.cost
            )
            return repartition_by_sampled_range(
                records, range_keys, estimated_total, num_partitions
            )


def _validate_documents_strict(parsed: DataFrame) -> DataFrame:
    """Validate like `screen_records`, but reject a whole document as 'bad_record' at its first incomplete record's `pos`."""
    completeness_expr = (
        f"transform(records, r -> {variants.has_paths('r', REQUIRED_PATHS)})"
    )
    validated = parsed.selectExpr(
        "*", f"int(array_position({completeness_expr}, false)) - 1 AS first_bad"
    )
    validated = validated.withColumn(
        "status", F.expr("IF(first_bad >= 0, 'bad_record', status)")
    )
    rows = screen_records(validated, keep=["first_bad"])
    return rows.withColumn("pos", F.expr("IF(first_bad >= 0, first_bad, pos)")).drop(
        "first_bad"
    )


def _copy_table_and_prepare_rows(
    spark: SparkSession, data_dir: str, name: str, cost: int
) -> tuple[NumberedTable, DataFrame]:
    """Copy the users table in `data_dir` and prepare its snapshot rows concurrently, returning both."""
    scratch = Scratch(spark, "users")
    table = get_users_table(spark, f"{scratch.path}/users")
    loader = UserLoader(table, f"{scratch.path}/quarantine", cost)
    copy_table = partial(table.create_from, read_users(spark, data_dir))
    _, rows = run_concurrently(
        spark,
        copy_table,
        partial(loader.prepare, read_responses(spark, data_dir), name, scratch),
    )
    return table, rows


def load_users(spark: SparkSession, data_dir: str, cost: int = DEMO_COST) -> DataFrame:
    """Append all snapshots to a copy of the users table and return the new rows."""
    table, rows = _copy_table_and_prepare_rows(spark, data_dir, "snapshots", cost)
    return table.rows_of(table.append(rows, "snapshots"))


def load_users_strict(
    spark: SparkSession, data_dir: str, cost: int = DEMO_COST
) -> DataFrame:
    """Load only fully valid documents into a new table, and return each document's load status."""
    scratch_path = Scratch(spark, "users").path
    table = get_users_table(spark, f"{scratch_path}/users", traced=True)
    loader = UserLoader(
        table, f"{scratch_path}/quarantine", cost, OnReject.SKIP_DOCUMENT
    )
    loader.append(read_responses(spark, data_dir), "snapshots")
    rejected = read_quarantine(spark, loader.quarantine).selectExpr(
        "response_id",
        "load_date",
        "IF(reason = 'bad_record', reason, 'bad_document') AS status",
        "pos AS first_bad_pos",
        "0L AS rows_loaded",
    )
    by_response = table.read().groupBy(
        "response_id", F.col("date_insertion").alias("load_date")
    )
    loaded = by_response.agg(
        F.lit("loaded").alias("status"), F.count("*").alias("rows_loaded")
    )
    return rejected.unionByName(loaded, allowMissingColumns=True)


def reload_dates(
    spark: SparkSession, data_dir: str, cost: int = DEMO_COST
) -> DataFrame:
    """Overwrite the snapshots' dates in a copy of the users table, and compare row counts per date before and after."""
    table, rows = _copy_table_and_prepare_rows(spark, data_dir, "reload", cost)
    load = table.replace_dates(rows, "reload")
    original_rows = read_users(spark, data_dir).select("date_insertion")
    before_after_rows = (
        table.read()
        .select("date_insertion", "id")
        .unionByName(original_rows, allowMissingColumns=True)
    )
    return before_after_rows.groupBy("date_insertion").agg(
        F.count_if(F.isnull("id")).alias("rows_before"),
        F.count("id").alias("rows_after"),
        (F.max("id") >= load.first_id).alias("reloaded"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
