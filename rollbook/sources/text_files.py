"""I/O for dated text files named `<prefix>_<date>.<suffix>` or `<prefix>_<date>_<id>.<suffix>`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.ordering import add_row_numbers
from rollbook.sources.storage import Location, NewFolder

# By default, a file stream ignores files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_DATE_AND_ID_PATTERN = (
    r"_([0-9]{4}-[0-9]{2}-[0-9]{2})(?:_(-?[0-9]+)|/part-[^/]*)?\.[a-z]+\z"
)


def read_snapshot_files(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    """Recursively read `data_*.json` files, one document per file, as (response_id, load_date, body)."""
    return _parse_dated_files(
        _read_files(spark, folder, "data_*.json", streaming)
    ).toDF("response_id", "load_date", "body")


def read_flat_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read `ETL_*.csv` files and part files in `ETL_*` directories as (file_id, export_date, body)."""
    exports_df = _read_files(spark, folder, "*.csv", False).filter(
        "path RLIKE '/ETL_[^/]*(/part-[^/]*)?$'"
    )
    return _parse_dated_files(exports_df).toDF("file_id", "export_date", "body")


def read_report_files(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    """Recursively read `summary_*.csv` files as (file_id, report_date, body)."""
    return _parse_dated_files(
        _read_files(spark, folder, "summary_*.csv", streaming)
    ).toDF("file_id", "report_date", "body")


def read_snapshot_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read `data_*.jsonl` files, one document per line, as (response_id, load_date, body).

    Unlike single-document files, these are splittable and can be of any size. Ids are assigned
    sequentially, ordered by file path and then by line.
    """
    lines_df = _with_line_numbers(
        spark.read.text(folder, pathGlobFilter="data_*.jsonl", recursiveFileLookup=True)
    )
    return lines_df.select("position", _extract_date_from_path(), "value").toDF(
        "response_id", "load_date", "body"
    )


def read_url_list(spark: SparkSession, path: str) -> DataFrame:
    """Read one URL per line from a text file or directory as (position, source_url)."""
    return _with_line_numbers(spark.read.text(path)).select(
        "position", F.trim("value").alias("source_url")
    )


def _with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Drop blank lines and add the file `path` and a 1-based `position` that is independent of input splits."""
    indexed_df = lines_df.filter("trim(value) <> ''").selectExpr(
        "value",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS n",
    )
    return add_row_numbers(indexed_df, ["path", "split", "n"], "position")


def _read_files(
    spark: SparkSession, folder: str, pattern: str, streaming: bool
) -> DataFrame:
    """Read each matching file as one row. Spark skips zero-byte files."""
    reader = (
        spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS)
        if streaming
        else spark.read
    )
    return reader.load(
        folder,
        "binaryFile",
        _FILE_SCHEMA,
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
    )


def _parse_dated_files(files_df: DataFrame) -> DataFrame:
    """Extract each file's id, date and text. If the file name has no id, use a hash of the path."""
    file_id = F.coalesce(
        F.regexp_extract("path", _DATE_AND_ID_PATTERN, 2).try_cast("bigint"),
        F.xxhash64("path"),
    )
    return files_df.select(
        file_id,
        _extract_date_from_path(),
        F.make_valid_utf8(F.col("content").cast("string")),
    )


def _extract_date_from_path() -> Column:
    missing_date_error = F.raise_error(
        F.concat(F.lit("no date in the name of "), "path")
    )
    return F.coalesce(
        F.regexp_extract("path", _DATE_AND_ID_PATTERN, 1).try_cast("date"),
        missing_date_error,
    )


def write_text_file(
    lines_df: DataFrame, order_col: str, text_col: str, folder: str, file_name: str
) -> None:
    """Write `text_col` to a single UTF-8 file, sorted by `order_col`, overwriting any existing file.

    Tasks write sorted, consecutive part files. A single part is renamed; multiple parts are concatenated as bytes.
    """
    target = Location(lines_df.sparkSession, f"{folder}/{file_name}")
    with NewFolder(lines_df.sparkSession, folder, "_parts") as staging_dir:
        lines_df.orderBy(order_col).select(text_col).write.text(
            staging_dir.path, lineSep="\n"
        )
        part_names = sorted(
            (n for n in staging_dir.names() if n.startswith("part-")),
            key=lambda n: int(n.split("-")[1]),
        )
        if len(part_names) == 1:
            (staging_dir / part_names[0]).move_to(target)
        else:
            target.join_files([staging_dir / part for part in part_names])
