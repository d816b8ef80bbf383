from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tabwright.sources import files, keyed_table, scratch
from tabwright.sources.files import create_text_file
from tabwright.sources.journal import Journal
from tabwright.sources.keyed_table import KeyedTable
from tabwright.sources.output import JobOutput
from tabwright.sources.stored_table import StoredTable, export_csv
from tests.support import rows_of, inject_failure


def test_journal_lists_only_committed_entries_in_order(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert (journal.latest(), journal.entries()) == (None, [])
    # Simulate the partial temp file left by an interrupted write.
    (tmp_path / "00000001.json.abc.draft").write_text('{"x": ')
    entries = [{"x": i / 7, "name": "é"} for i in range(11)]
    for entry in entries:
        journal.append(entry)
    assert (journal.latest(), journal.entries()) == (entries[-1], entries)
    with pytest.raises(FileExistsError):
        create_text_file(spark, str(tmp_path / "00000001.json"), "{}")


def test_table_supports_overwrite_and_append(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    table.append(spark.range(1))
    assert rows_of(StoredTable(spark, str(tmp_path)).read()) == [(0,), (10,), (11,)]
    assert rows_of(table.read(first_part=1)) == [(0,)]
    with pytest.raises(ValueError, match="other columns"):
        table.append(spark.sql("SELECT 'text' AS id"))


def test_partitioned_table_preserves_schema_even_when_empty(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    df = spark.sql("SELECT 'train' AS split, 1 AS x")
    for input_df in (df, df.limit(0)):
        table.replace(input_df, partition_by=["split"])
        assert (table.read().dtypes, rows_of(table.read())) == (
            input_df.dtypes,
            rows_of(input_df),
        )


def test_failed_or_rejected_write_preserves_previous_version(spark, tmp_path):
    def fail_validation():
        raise ValueError("refused")

    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.replace(inject_failure(spark.range(100), "id = 99"))
    with pytest.raises(ValueError, match="refused"):
        table.replace(spark.range(5), check=fail_validation)
    assert rows_of(table.read()) == [(0,), (1,)]
    assert not list(tmp_path.glob("_incoming*"))


@pytest.mark.parametrize("partition_by", [[], ["half"]])
def test_external_readers_see_no_stale_rows_after_overwrite(
    spark, tmp_path, partition_by
):
    for start, size in ((0, 40), (100, 60), (200, 1)):
        df = spark.range(start, start + size, numPartitions=4).selectExpr(
            "id", "int(id % 2) AS half"
        )
        JobOutput(spark, str(tmp_path)).write("numbers", df, partition_by)
    assert rows_of(spark.read.parquet(str(tmp_path / "numbers"))) == [(200, 0)]
    assert pq.read_table(tmp_path / "numbers").to_pylist() == [{"id": 200, "half": 0}]
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 1
    )


def test_export_overwrites_previous_export_and_preserves_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "notes.csv").write_text("mine")
    export_csv(spark.range(70, 80, numPartitions=3), str(tmp_path))
    paths_before = set(tmp_path.iterdir())
    assert rows_of(export_csv(spark.range(2, numPartitions=1), str(tmp_path))) == [
        (0,),
        (1,),
    ]
    assert [file.read_text() for file in sorted(tmp_path.rglob("*.csv"))] == [
        "mine",
        "id\n0\n1\n",
        "id\n",
        "id\n",
    ]
    assert set(tmp_path.iterdir()) == paths_before


def test_files_are_published_concurrently(spark, tmp_path, monkeypatch):
    def publish_after_barrier(*args, publish=files.publish_file):
        barrier.wait()
        publish(*args)

    barrier = Barrier(20, timeout=60)
    monkeypatch.setattr(files, "publish_file", publish_after_barrier)
    for start in (0, 1000):
        df = spark.range(start, start + 80, numPartitions=10).selectExpr(
            "id", "int(id % 4) AS quarter"
        )
        StoredTable(spark, str(tmp_path)).replace(df, partition_by=["quarter"])
        assert rows_of(spark.read.parquet(str(tmp_path))) == rows_of(df)


@pytest.mark.parametrize("published", range(3))
def test_partially_published_write_is_fully_readable_and_recovered(
    spark, tmp_path, monkeypatch, published
):
    def publish_then_fail(
        session, staged_path, target_path, publish=files.publish_file
    ):
        if target_path.endswith(f"{published}.parquet"):
            publish(session, staged_path, target_path)
            raise InterruptedError

    StoredTable(spark, str(tmp_path)).replace(spark.range(100, 140, numPartitions=6))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish_file", publish_then_fail)
        StoredTable(spark, str(tmp_path)).replace(spark.range(3, numPartitions=3))
    table = StoredTable(spark, str(tmp_path))
    assert rows_of(table.read()) == [(0,), (1,), (2,)]
    table.append(spark.range(3, 4, numPartitions=1))
    assert (
        rows_of(spark.read.parquet(str(tmp_path)))
        == rows_of(table.read())
        == [(0,), (1,), (2,), (3,)]
    )


@pytest.mark.parametrize(
    ("share", "expected"), [(1.5, [1, 2, 2, 3, 1, 1]), (100, [1, 2, 2, 3, 2, 2])]
)
def test_upsert_merges_changes_and_ignores_replayed_batches(
    spark, tmp_path, monkeypatch, share, expected
):
    monkeypatch.setattr(keyed_table, "REWRITE_AT_SHARE", share)
    monkeypatch.setattr(keyed_table, "COMBINE_AT_PARTS", 2)
    stored_table = StoredTable(spark, str(tmp_path))
    table = KeyedTable(
        stored_table, lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    part_counts = []
    for batch_id in (0, 1, 1, 2, 3, 0):
        table.upsert(
            spark.range(batch_id + 1, numPartitions=1).selectExpr("id", "1L AS n"),
            batch_id,
        )
        part_counts.append(len(stored_table.part_sizes()))
    assert part_counts == expected
    assert rows_of(table.read()) == [(0, 4), (1, 3), (2, 2), (3, 1)]


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = scratch.get_checkpoint_folder(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in file for file in scratch.stage(spark.range(3)).inputFiles()
    )


def test_staged_and_cached_deletes_files_and_unpersists_on_exit(spark):
    scratch_root = Path(
        scratch.new_scratch_folder(spark, "probe").path.removeprefix("file:")
    ).parent
    paths_before = set(scratch_root.iterdir())
    with scratch.staged_and_cached(spark.range(3)) as staged_df:
        assert (staged_df.count(), len(set(scratch_root.iterdir()) - paths_before)) == (
            3,
            1,
        )
    assert (set(scratch_root.iterdir()), staged_df.is_cached) == (paths_before, False)


def test_checkpoint_dir_is_required_on_a_cluster():
    def make_session(conf):
        return SimpleNamespace(
            conf=conf, sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=str)
        )

    assert (
        scratch.get_checkpoint_folder(
            make_session({"spark.checkpoint.dir": "hdfs:///x"})
        )
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(make_session({}))


@pytest.mark.parametrize("costly_from", [0, 1024**3])
def test_materialize_keeps_only_small_results_on_driver(
    spark, monkeypatch, costly_from
):
    monkeypatch.setattr(scratch, "COSTLY_INPUT_BYTES", costly_from)
    monkeypatch.setattr(scratch, "MAX_LOCAL_ROWS", 5)
    monkeypatch.setattr(scratch, "MAX_LOCAL_BYTES", 1000)
    monkeypatch.setattr(scratch, "MAX_LOCAL_ROW_BYTES", 700)
    text_dfs = [
        spark.range(n).selectExpr(f"repeat('x', {size}) AS text")
        for n, size in ((2, 600), (1, 800), (1, 600))
    ]
    dfs = [spark.range(5), spark.range(6), *text_dfs]
    results = [scratch.materialize(df) for df in dfs]
    assert [result.isLocal() for result in results] == [True, False, False, False, True]
    assert list(map(rows_of, results)) == list(map(rows_of, dfs))
