"""Reading the star schema from each supported file format and writing tables safely."""

from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallyhouse import Star, StoredTable
from tallyhouse.runtime import scratch_space, checkpoint_to_parquet, shared_folder
from tallyhouse.sources.star import FILE_FORMATS, shared
from tallyhouse.sources.tables import Partitioning
from tallyhouse.streaming.runner import MicroBatch
from tests.compare import assert_same_rows, make_df, sorted_tuples


@pytest.mark.parametrize("file_format", FILE_FORMATS)
@pytest.mark.parametrize("table", ["stg_cliente", "fact_pedido_item"])
def test_tables_round_trip_through_each_format(
    spark, awkward, tmp_path, file_format, table
):
    df = Star.open(spark, awkward).table(table)
    df.write.options(**FILE_FORMATS[file_format]).save(
        str(tmp_path / f"{table}.{file_format}"), format=file_format
    )
    assert_same_rows(Star.open(spark, tmp_path, file_format).table(table), df)


def test_read_fails_on_malformed_row(spark, tmp_path):
    # The date in this row is intentionally malformed.
    (tmp_path / "dim_vendedor.csv").write_text(
        "vendedor_id,nombre,zona,fecha_ingreso\n1,Uno,Norte,ayer\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        Star.open(spark, tmp_path, "csv").sellers.collect()


def test_results_are_memoized_only_when_sharing_is_enabled(spark, awkward):
    get_seller_ids = shared(lambda star: star.sellers.select("vendedor_id"))
    star = Star.open(spark, awkward)
    memoizing_star = star.sharing()
    assert get_seller_ids(star) is not get_seller_ids(star)
    assert get_seller_ids(memoizing_star) is get_seller_ids(memoizing_star)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_parquet_checkpoints_use_configured_checkpoint_dir(spark):
    files = checkpoint_to_parquet(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    StoredTable(spark, tmp_path, "t").replace(spark.range(3))
    failing_df = spark.range(9).selectExpr(
        "IF(id < 8, id, raise_error('stopped')) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        StoredTable(spark, tmp_path, "t").replace(failing_df)
    assert sorted_tuples(StoredTable(spark, tmp_path, "t").read()) == [(0,), (1,), (2,)]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tmp_path):
    table = StoredTable(spark, tmp_path, "t").replace(spark.range(3))
    snapshot_df = table.read()
    old_folders = table.folders
    table.replace(spark.range(1), note="second")
    assert (snapshot_df.count(), table.read().count()) == (3, 1)
    assert StoredTable(spark, tmp_path, "t").notes == {"note": "second"}
    assert table.unused_folders() == old_folders and Path(old_folders[0]).is_dir()


def test_write_from_stale_version_is_rejected(spark, tmp_path):
    writer = StoredTable(spark, tmp_path, "t")
    stale_writer = StoredTable(spark, tmp_path, "t")
    writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.replace(spark.range(2))


def test_read_fails_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path, "t").read()


def test_micro_batch_upsert_replaces_all_rows_with_matching_keys(at_scale, tmp_path):
    expected_by_key = {}
    for batch_id, keys in enumerate(
        [[1, 1, 200, -3], [1], [200, 200, 1], [], [-3, 4000]]
    ):
        rows = [(key, batch_id, position) for position, key in enumerate(keys)]
        batch_df = make_df(at_scale, rows, "id int, step int, position int")
        table = MicroBatch(at_scale, tmp_path, batch_id).store(
            "t", batch_df, key=["id"], ranged_by="id"
        )
        expected_by_key |= {key: [row for row in rows if row[0] == key] for key in keys}
        assert sorted_tuples(table.read()) == sorted(
            row for rows in expected_by_key.values() for row in rows
        )
    assert len(table.folders) == 4 and table.notes == {"batch": 4}


def test_rewrite_supersedes_only_affected_partitions(spark, tmp_path):
    table = StoredTable(spark, tmp_path, "t").replace(
        spark.range(8), partitioning=Partitioning("id", id_bits=2)
    )
    untouched_folder, replaced_folder = table.folders
    table.rewrite({1}, spark.range(7, 9))
    assert (
        table.unused_folders() == [replaced_folder]
        and table.folders[0] == untouched_folder
    )
    assert sorted_tuples(table.read_between("id", 3, 7)) == [
        (3,),
        (7,),
    ] and sorted_tuples(table.read_last_write()) == [(7,), (8,)]


def test_partition_pruning_uses_same_time_zone_for_bounds_and_rows(at_scale, tmp_path):
    # In the session's time zone, the first hours of April in UTC still belong to March.
    start = datetime(2025, 4, 1, 1, tzinfo=UTC)
    end = datetime(2025, 4, 9, tzinfo=UTC)
    df = at_scale.createDataFrame(
        [(1, start), (2, end), (3, end.replace(month=5))], "id int, at timestamp"
    )
    table = StoredTable(at_scale, tmp_path, "t").replace(
        df, partitioning=Partitioning("at")
    )
    filtered_df = table.read_between("at", start, end)
    assert sorted_tuples(filtered_df.select("id")) == [(1,), (2,)]
    assert {Path(file).parent.name for file in filtered_df.inputFiles()} == {
        "part=202503",
        "part=202504",
    }


def test_scratch_space_cleans_up_only_its_own_files(spark):
    existing_df = checkpoint_to_parquet(spark.range(3))
    with pytest.raises(ZeroDivisionError), scratch_space(spark):
        files = [
            Path(urlparse(file).path)
            for file in checkpoint_to_parquet(spark.range(3)).inputFiles()
        ]
        assert files and all(map(Path.exists, files))
        raise ZeroDivisionError
    assert not any(map(Path.exists, files))
    assert existing_df.count() == checkpoint_to_parquet(spark.range(3)).count() == 3
