"""Tests for country-partitioned storage, versioned tables and scratch space."""

from types import SimpleNamespace

import pytest

from tests.comparing import assert_tables_equal, rows
from tests.samples import columns, create_df, make_line
from tillflow.operators.lookup import LookupTable
from tillflow.operators.staging import materialize, scratch_scope, shared_folder
from tillflow.session import with_defaults
from tillflow.sources import files
from tillflow.sources.country_folder import (
    count_committed_rows,
    read_country_folder,
    restore_empty_country,
    write_country_folder,
)
from tillflow.sources.versioned_table import FOLDERS_PER_MERGE, BatchId, VersionedTable

COUNTRIES = [
    "",
    "042",
    "42",
    "Norway",
    "norway",
    "Norway ",
    "a/b:c=d%2F",
    "[*?{,}]\\+",
    "Åland's",
]


@pytest.fixture
def everywhere(spark):
    return create_df(
        spark, (make_line(country=name, quantity=n) for n, name in enumerate(COUNTRIES))
    )


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, f"{tmp_path}/table")


def collect_quantities(df) -> list[int]:
    return [quantity for (quantity,) in rows(df.select("quantity"))]


def test_country_partition_values_round_trip(spark, tmp_path, everywhere):
    assert write_country_folder(everywhere, f"{tmp_path}/out") == len(COUNTRIES)
    assert_tables_equal(
        restore_empty_country(read_country_folder(spark, f"{tmp_path}/out")), everywhere
    )


def test_country_filter_prunes_partitions(spark, tmp_path, everywhere):
    write_country_folder(everywhere, f"{tmp_path}/out")
    (pruned_file,) = tmp_path.glob("out/country=Norway/part-*")
    pruned_file.write_bytes(b"unreadable")
    filtered = read_country_folder(spark, f"{tmp_path}/out", countries=["", "042"])
    assert collect_quantities(filtered) == [0, 1]
    assert read_country_folder(spark, f"{tmp_path}/out", countries=[]).isEmpty()


def test_count_committed_rows(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        count_committed_rows(spark, f"{tmp_path}/nowhere")
    assert count_committed_rows(spark, str(tmp_path)) == 0

    write_country_folder(
        create_df(spark, [make_line()] * 3), str(tmp_path), append=True
    )
    (data_file,) = tmp_path.glob("country=*/part-*")
    for uncommitted_name in (".part-1.inprogress", "_part-2"):
        data_file.with_name(uncommitted_name).write_bytes(data_file.read_bytes())
    assert count_committed_rows(spark, str(tmp_path)) == 3


def test_table_reads_and_replaces_rows_for_any_partition_value(
    spark, table, everywhere
):
    table.commit(everywhere)
    assert_tables_equal(
        restore_empty_country(VersionedTable(spark, table.path).read()), everywhere
    )
    assert [collect_quantities(table.read([name])) for name in COUNTRIES] == [
        [n] for n in range(9)
    ]
    table.replace(
        LookupTable(everywhere, "quantity"), create_df(spark, [make_line(quantity=99)])
    )
    assert collect_quantities(table.read()) == [99]


def test_replace_rewrites_only_affected_folders(spark, table):
    table.commit(create_df(spark, [make_line(quantity=1)]))
    (unaffected_folder,) = table.folders()
    table.commit(create_df(spark, [make_line(quantity=2), make_line(quantity=3)]))
    stale_keys = LookupTable(columns(spark, quantity=[3]), "quantity")
    table.replace(stale_keys, create_df(spark, [make_line(quantity=4)]))
    assert collect_quantities(table.read()) == [1, 2, 4]
    assert unaffected_folder in table.folders()
    assert len(table.unused_folders()) == 1


def test_version_tracks_folders_rather_than_files(spark, table):
    table.commit(create_df(spark, [make_line()] * 20), max_rows_per_file=1)
    assert (len(table.folders()), len(table.read().inputFiles())) == (1, 20)


def test_compaction_bounds_file_count_across_appends_and_restarts(spark, tmp_path):
    for i in range(50):
        table = VersionedTable(spark, str(tmp_path), None)
        table.commit(spark.range(i, i + 1, 1, 1).toDF("quantity"), rebalance=False)
        table.tidy()
        assert len(table.folders()) < FOLDERS_PER_MERGE
    assert len(table.read().inputFiles()) < FOLDERS_PER_MERGE
    assert collect_quantities(table.read()) == list(range(50))


def test_commit_is_idempotent_per_batch_id(spark, table):
    for batch in [BatchId("a", 0), BatchId("a", 0), BatchId("b", 0), BatchId("a", 1)]:
        VersionedTable(spark, table.path).commit(
            create_df(spark, [make_line()]), batch=batch
        )
    assert table.read().count() == 3


def test_failed_commit_leaves_table_unchanged(spark, table):
    def fail_validation(_):
        raise RuntimeError("not good enough")

    table.commit(create_df(spark, [make_line(quantity=1)]))
    with pytest.raises(RuntimeError, match="not good enough"):
        table.commit(
            create_df(spark, [make_line(quantity=2)]),
            drop=table.folders(),
            check=fail_validation,
        )
    with pytest.raises(TypeError, match="quantity is stored as"):
        table.commit(columns(spark, quantity=["two"], country=["Chad"]))
    with pytest.raises(ValueError, match="partitioned by country"):
        VersionedTable(spark, table.path, "quantity")
    assert collect_quantities(table.read()) == [1]


def test_commit_fails_on_concurrent_write_conflict(spark, table):
    table.commit(create_df(spark, [make_line(quantity=1)]))
    stale_folders = table.folders()
    VersionedTable(spark, table.path).overwrite(
        create_df(spark, [make_line(quantity=2)])
    )
    with pytest.raises(RuntimeError, match="another writer"):
        table.commit(table.read_folders(stale_folders), drop=stale_folders)
    assert collect_quantities(table.read()) == [2]


def test_vacuum_removes_only_folders_created_by_this_writer(spark, table):
    VersionedTable(spark, table.path).commit(create_df(spark, [make_line(quantity=1)]))
    (existing_folder,) = table.folders()
    for quantity in (2, 3, 4):
        table.overwrite(create_df(spark, [make_line(quantity=quantity)]))
    table.vacuum(keep_versions=2)
    assert len(table.unused_folders()) == 2
    table.vacuum()
    assert table.unused_folders() == [f"{table.path}/{existing_folder}"]
    assert collect_quantities(VersionedTable(spark, table.path).read()) == [4]


def test_job_cannot_remove_unowned_paths(spark, tmp_path):
    owned_paths = files.OwnedPaths(spark)
    with pytest.raises(FileExistsError):
        owned_paths.claim(str(tmp_path))
    for path in (str(tmp_path), owned_paths.claim(f"{tmp_path}/new") + "/.."):
        with pytest.raises(PermissionError):
            owned_paths.remove(path)


def test_scratch_tables_use_checkpoint_dir_and_are_removed_on_scope_exit(spark):
    with scratch_scope(spark):
        (scratch_file,) = materialize(
            spark.range(1, numPartitions=1), "numbers"
        ).inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in scratch_file
        assert files.exists(spark, scratch_file)
    assert not files.exists(spark, scratch_file)


def test_with_defaults_preserves_explicit_config_and_unsets_defaults_on_exit(
    spark, configure
):
    explicit_key = "spark.sql.files.minPartitionNum"
    unset_key = "spark.sql.files.maxPartitionBytes"
    configure(explicit_key, 7)
    with with_defaults(spark, {explicit_key: "1", unset_key: "99"}):
        assert [spark.conf.get(key) for key in (explicit_key, unset_key)] == ["7", "99"]
    assert [spark.conf.get(key, None) for key in (explicit_key, unset_key)] == [
        "7",
        None,
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
