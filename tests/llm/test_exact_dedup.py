"""Test incremental deduplication with the digest index, and its physical plan."""

import shutil

import pyarrow.parquet as pq

from rollbook.llm import corpus
from rollbook.llm.exact_dedup import DigestIndex, find_exact_copies
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    max_partition_fraction,
    get_physical_plan,
)
from tests.support.compare import (
    force_large_data_plan,
    assert_matches_sql,
    assert_rows_equal,
)


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(find_exact_copies, spark, sample_dir)


def test_handles_edge_case_rows(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        (20, LONG_TEXT.upper()),
        (21, LONG_TEXT + " "),
        (None, "ONE"),
        (0, EDGE_CASE_ROWS[-1][1]),
    ]
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").encode().lower(), []).append((doc_id, text))
    canonical_rows = [
        max(group, key=lambda row: (row[0] is not None, row[0]))
        for group in groups.values()
    ]
    expected = [
        (n, keep_id, len(group), n == keep_id)
        for group, (keep_id, _) in zip(groups.values(), canonical_rows)
        for n, _ in group
    ]
    docs_df = make_documents_df(spark, rows)
    index = DigestIndex(spark, f"{tmp_path}/an index")
    assert_rows_equal(index.add(docs_df).drop("digest"), expected)
    deduplicated_df = index.keep_new(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), canonical_rows)


def test_deduplicates_across_batches(spark, tmp_path, monkeypatch):
    def deduplicate_batch(*rows):
        index = DigestIndex(spark, str(tmp_path), buckets=3 + len(rows))
        return index.keep_new(make_documents_df(spark, rows)).select("doc_id")

    monkeypatch.setattr(corpus, "BROADCAST_IDS", 0)
    assert_rows_equal(deduplicate_batch(), [])
    assert_rows_equal(deduplicate_batch((1, "a"), (2, "A"), (3, "b")), [(2,), (3,)])
    for _ in range(2):
        assert_rows_equal(deduplicate_batch((4, "a"), (5, "c")), [(5,)])
    index_files = {
        file.name: pq.read_table(file).to_pydict()
        for file in tmp_path.glob("*.parquet")
    }
    assert sorted(n for file in index_files.values() for n in file["keep_id"]) == [
        2,
        3,
        5,
    ]
    assert all(
        file["digest"] == sorted(file["digest"]) for file in index_files.values()
    )
    assert all(int(name.split("_")[1][:5]) < 3 for name in index_files)
    assert not spark.catalog.listTables(pattern="digest_index*")


def test_ignores_uncommitted_files_from_aborted_append(spark, tmp_path):
    docs_df = make_documents_df(spark, [(1, "a")])
    DigestIndex(spark, f"{tmp_path}/killed", 1).add(docs_df)
    shutil.copytree(
        tmp_path / "killed",
        tmp_path / "index/_temporary/0/task_202502270800_0001_m_000000",
    )
    assert_rows_equal(
        DigestIndex(spark, f"{tmp_path}/index", 1)
        .add(docs_df)
        .select("doc_id", "kept"),
        [(1, True)],
    )


def test_anti_join_uses_sort_merge_without_shuffling_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    with index.table() as table_name:
        plan = get_physical_plan(
            index.unknown(
                spark.range(9).selectExpr("binary(string(id)) AS digest"), table_name
            )
        )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_large_duplicate_group_does_not_skew_partitions(spark, tmp_path):
    docs_df = spark.range(0, 120_000, 1, 8).selectExpr(
        "id AS doc_id", "IF(id % 10 > 0, 'same', string(id)) AS text"
    )
    with force_large_data_plan(spark):
        decisions_df = DigestIndex(spark, str(tmp_path)).add(docs_df)
        assert decisions_df.filter("kept").count() == 12_001
        assert max_partition_fraction(decisions_df) < 0.4
