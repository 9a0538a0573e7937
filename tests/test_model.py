from datetime import datetime, timedelta, timezone

import pytest

from lakeferry import Run, SpecError, TableName, TableSpec
from lakeferry.functions.secrets import describe_error
from lakeferry.storage.layout import batch_path, folder_name

CONFIG_ENTRY = {
    "source_catalog": "c",
    "source_schema": "s",
    "source_table": "t",
    "pk_columns": "id",
    "load_type": "full",
}


@pytest.mark.parametrize(
    "fault",
    [
        {"load_type": "delta"},
        {"load_type": "FULL"},
        {"load_type": "incr"},
        {"load_type": "incr", "watermark_column": ""},
        {"source_table": ""},
        {"source_catalog": None},
        {"pk_columns": None},
        {"num_partitions": "four"},
        {"num_partitions": "-2"},
        {"num_partitions": 0},
    ],
)
def test_from_entry_rejects_invalid_config(fault):
    with pytest.raises(SpecError):
        TableSpec.from_entry(CONFIG_ENTRY | fault)


def test_from_entry_tolerates_whitespace_and_empty_values():
    spec = TableSpec.from_entry(
        CONFIG_ENTRY
        | {"pk_columns": " a, ,b ", "num_partitions": " 2 ", "watermark_column": ""}
    )
    assert (spec.keys, spec.pk_columns, spec.slices, spec.watermark_column) == (
        ["a", "b"],
        " a, ,b ",
        2,
        None,
    )
    assert TableSpec.from_entry(CONFIG_ENTRY | {"pk_columns": ""}).keys == []


def test_incremental_batch_is_partitioned_by_utc_start_date():
    run = Run("r", datetime(2025, 3, 1, 22, tzinfo=timezone(timedelta(hours=-5))))
    spec = TableSpec(TableName("c", "s", "t"), "id", "incr", "modified")
    assert (
        batch_path(spec, run) == "s/t/load_type=incr/ingestion_date=2025-03-02/run_id=r"
    )


def test_default_run_ids_are_unique():
    assert Run().run_id != Run().run_id


def test_folder_name_escapes_names_to_unique_path_segments():
    names = ["plain", "a/b", "a%2Fb", "..", "%..", ".", "", "%", "x*", "Größe 1"]
    folders = [folder_name(name) for name in names]
    assert len(set(folders)) == len(names)
    assert not any("/" in folder or folder in ("", ".", "..") for folder in folders)
    assert (folders[0], folders[-1]) == (names[0], names[-1])


def test_describe_error_redacts_secrets():
    # These are dummy credentials.
    error = OSError("no login as loader:hunter two at db;PWD=abc;x=1 \ud800")
    assert (
        describe_error(error, ["hunter two"])
        == "OSError: no login as loader:*** at db;PWD=***;x=1 ?"
    )
