import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, count, count_if, lit, md5, raise_error

from cinelake.session import settings
from cinelake.sources.appends import AppendTable
from cinelake.sources.tables import KeyedTable, Table, read_table
from tests.support import assert_rows_equal, make_df, append_parquet_file

SCHEMA = "id bigint, value string"


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, pairs, SCHEMA).coalesce(1)


def test_missing_table_reads_as_empty_with_schema(spark, tmp_path):
    path = tmp_path / "missing"
    for empty_df in (
        Table(spark, path, SCHEMA).read(),
        read_table(spark, path, SCHEMA, ["id"]),
    ):
        assert empty_df.dtypes == [("id", "bigint"), ("value", "string")]
        assert empty_df.count() == 0


def test_failed_write_preserves_last_committed_version(spark, tmp_path, rows):
    table = Table(spark, tmp_path, SCHEMA)
    table.replace(rows((1, "kept")))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(3).withColumn("value", raise_error("lost").cast("string"))
        )
    # Simulate the directory left by a job that crashed before committing.
    (tmp_path / "00000007-full").mkdir()
    assert_rows_equal(table.read(), [(1, "kept")])
    table.replace(rows((2, "new")))
    assert_rows_equal(Table(spark, tmp_path, SCHEMA).read(), [(2, "new")])


def test_writer_removes_only_its_own_superseded_versions(spark, tmp_path, rows):
    Table(spark, tmp_path, SCHEMA).replace(rows((0, "earlier run")))
    table = Table(spark, tmp_path, SCHEMA)
    for version in range(3):
        table.replace(rows((version, "this run")))
    assert table.superseded() == ["00000001-full", "00000003-full"]


@pytest.mark.parametrize("compact_share", [0, 1000])
def test_upserts_and_deletes_match_dict_semantics(spark, tmp_path, rows, compact_share):
    expected = {1: "initial", 9: "untouched"}
    table = KeyedTable(spark, tmp_path, SCHEMA, ["id"], initial=rows(*expected.items()))
    table.compact_share, table.max_change_sets = compact_share, 2
    for changes in [
        {2: "a", 3: None},
        {1: "gone"},
        {2: "b"},
        {3: "gone", 4: "c"},
        {},
        {3: "back"},
    ]:
        table.upsert(
            rows(*changes.items(), *changes.items()),
            delete_where=col("value") == "gone",
        )
        expected = {
            key: value for key, value in (expected | changes).items() if value != "gone"
        }
        assert_rows_equal(read_table(spark, tmp_path, SCHEMA, ["id"]), expected.items())
        table.compact_if_due()
    assert_rows_equal(table.lookup(rows((1, ""), (2, ""), (7, ""))), [(2, "b")])
    table.compact()
    assert_rows_equal(spark.read.parquet(table.folder()), expected.items())


def test_small_upsert_does_not_rewrite_table(spark, tmp_path, rows):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["id"])
    table.upsert(spark.range(20_000).withColumn("value", md5(col("id").cast("string"))))
    snapshot_dir = table.folder()
    table.upsert(rows((5, "changed")))
    assert table.folder() == snapshot_dir
    assert_rows_equal(
        table.read().agg(count("*"), count_if(col("value") == "changed")), [(20_000, 1)]
    )


def test_read_and_lookup_do_not_shuffle_stored_rows(spark, tmp_path, rows):
    def get_executed_plan(df) -> str:
        return df._jdf.queryExecution().executedPlan().toString()

    table = KeyedTable(spark, tmp_path / "it's a table", SCHEMA, ["id"])
    table.upsert(spark.range(1_000).withColumn("value", lit("stored")))
    for value in ("changed", "changed again"):
        table.upsert(rows((5, value)))
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(
        spark, no_broadcast_conf | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        assert "Exchange" not in get_executed_plan(table.read())
        matched_df = table.lookup(rows((5, ""), (7, "")))
        plan_prefix, *exchanges = get_executed_plan(matched_df).split("Exchange")
        assert len(exchanges) == 1 and "FileScan" not in exchanges[0]
        assert re.search(
            r"PushedFilters: .*OrEqual\(id,5\),LessThanOrEqual\(id,5\)", plan_prefix
        )
        assert_rows_equal(matched_df, [(5, "changed again"), (7, "stored")])


def test_appends_only_new_keys_without_duplicates(spark, tmp_path, rows):
    table = AppendTable(spark, tmp_path / "table", SCHEMA, ["id"])
    for ids in ([1, 1, -(2**63)], [], [33, 1, 2**63 - 1], [-(2**63), 65, 33]):
        table.append(table.unseen(rows(*[(key, "x") for key in ids])))
    assert_rows_equal(table.read().select("id"), zip([-(2**63), 1, 33, 65, 2**63 - 1]))


def test_append_ignores_uncommitted_files_from_killed_job(spark, tmp_path, rows):
    # Simulate the files left by a job killed after a task commit but before the job commit.
    append_parquet_file(
        tmp_path / "_temporary" / "0" / "task_202509010000_0001_m_000000",
        [(1, "x")],
        SCHEMA,
    )
    table = AppendTable(spark, tmp_path, SCHEMA, ["id"])
    table.append(table.unseen(rows((1, "x"))))
    assert_rows_equal(table.read(), [(1, "x")])


def test_reads_plain_parquet_from_directory_file_or_glob(spark, tmp_path):
    append_parquet_file(tmp_path, [(1, "x")], SCHEMA)
    for path in (tmp_path, tmp_path / "part-0.parquet", tmp_path / "part-*"):
        assert_rows_equal(read_table(spark, path, SCHEMA, ["id"]), [(1, "x")])
