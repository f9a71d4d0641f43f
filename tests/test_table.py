from unittest import mock

import pytest

from tests.support import stopping_at_commit, values
from tickloom.session import create_small_dataframe
from tickloom.sources import scratch
from tickloom.sources.folder import Folder
from tickloom.sources.table import Run, Table, read_rows

SCHEMA = "key STRING, value INT"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"))


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_dataframe(spark, list(pairs), SCHEMA)


def content(table: Table) -> list[tuple]:
    return values(table.read(), "key", "value")


def test_reading_missing_table_raises_without_fallback_schema(table):
    assert table.read(or_empty=SCHEMA).count() == 0
    with pytest.raises(FileNotFoundError):
        table.read()


def test_append_is_idempotent_per_run(table, rows):
    for position in (0, 0, 1, 0):
        table.append(rows(("a", position)), Run("loader", position))
    assert content(table) == [("a", 0), ("a", 1)]


@pytest.mark.parametrize("mode", ["append", "overwrite"])
def test_uncommitted_write_is_invisible_and_can_be_retried(table, rows, mode):
    table.append(rows(("a", 1)))
    with stopping_at_commit():
        table.write(rows(("b", 2)), mode, Run("second"))
    snapshot_before_retry = table.read()
    table.write(rows(("b", 2)), mode, Run("second"))
    assert values(snapshot_before_retry, "key") == ["a"]
    assert (
        values(table.read(), "key") == {"append": ["a", "b"], "overwrite": ["b"]}[mode]
    )


def test_merge_upserts_and_deletes_by_key_without_affecting_later_appends(table, rows):
    table.append(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    table.merge(rows(("a", 5), ("b", None), ("d", 6)), ["key"], delete="value IS NULL")
    table.append(rows(("a", 7)))
    expected = [("a", 5), ("a", 7), ("c", 4), ("d", 6)]
    assert content(table) == expected
    table.compact()
    assert content(table) == expected


def test_reaching_part_limit_triggers_compaction_before_next_write(table, rows):
    with mock.patch("tickloom.sources.table.PARTS_BEFORE_COMPACTING", 3):
        for value in range(4):
            table.merge(rows(("a", value)), ["key"], Run("stream", value))
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2
    assert (content(table), table.progress("stream")) == ([("a", 3)], 3)


def test_small_changes_are_compacted_without_rewriting_large_base_files(table, rows):
    table.append(
        rows(("a", -1), ("gone", -1), *((f"key {n * 7919}", n) for n in range(20_000))),
        marks={"read": 3},
    )
    base_files = set(table.read().inputFiles())
    with mock.patch("tickloom.sources.table.PARTS_BEFORE_COMPACTING", 4):
        table.merge(rows(("gone", None)), ["key"], delete="true")
        for value in range(3):
            table.merge(rows(("a", value)), ["key"])
            table.append(rows(("a", 10 + value)))
    current_files = set(table.read().inputFiles())
    assert (
        base_files < current_files
        and len({path.rpartition("/")[0] for path in current_files}) <= 5
    )
    assert values(
        table.read(only=lambda df: df.filter("key IN ('a', 'gone')")), "value"
    ) == [2, 12]
    assert table.marks() == {"read": 3}


def test_content_metadata_is_cleared_by_overwrite_and_preserved_by_compaction(
    table, rows
):
    table.append(rows(("a", 1)), Run.of_content("a"), marks={"read": 1})
    table.append(rows(("b", 2)), Run("monday"))
    table.compact()
    assert (table.append(rows(("a", 1)), Run.of_content("a")), table.marks()) == (
        False,
        {"read": 1},
    )
    table.overwrite(rows())
    assert (table.append(rows(("a", 1)), Run.of_content("a")), table.marks()) == (
        True,
        {},
    )
    assert not table.append(rows(("b", 2)), Run("monday"))


def test_latest_version_is_found_when_early_versions_are_missing(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for version in (9, 10):
        folder.add_version(f"version {version}", version)
    assert folder.last_version() == "version 10"


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(table, rows):
    table.append(rows(("a", 1)))
    table.append(rows(("b", 2)).selectExpr("*", "true AS extra"))
    assert values(table.read(), "key", "extra") == [("a", None), ("b", True)]
    with pytest.raises(ValueError, match="value as int"):
        table.append(rows(("c", 3)).selectExpr("key", "string(value) AS value"))


def test_duplicate_version_number_is_rejected(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.add_version("first", 1)
    with pytest.raises(FileExistsError):
        folder.add_version("rival", 1)
    assert folder.last_version() == "first"


def test_read_rows_supports_plain_parquet(spark, rows, tmp_path):
    rows(("a", 1)).write.parquet(str(tmp_path / "plain"))
    assert values(read_rows(spark, str(tmp_path / "plain")), "key") == ["a"]


def test_append_to_plain_parquet_directory_is_rejected(table, rows):
    rows(("a", 1)).write.parquet(table.path)
    with pytest.raises(ValueError, match="would hide"):
        table.append(rows(("b", 2)))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(mock_spark, "rows")
