import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import functions as F

from lakeferry import (
    FolderLedger,
    FrameSource,
    Lake,
    Run,
    TableName,
    TableSpec,
    ingest_full,
    ingest_table,
)
from lakeferry.functions.secrets import redact
from lakeferry.functions.strict_json import json_integer, parse_object
from lakeferry.monitoring.lake_files import (
    deletable_files,
    audit_lake,
    list_orphan_folders,
)
from lakeferry.monitoring.watermarks import repair_watermarks
from lakeferry.sources.local import create_local_dataframe
from lakeferry.storage.listing import list_landing_files
from lakeferry.storage.manifest import MANIFEST_FILE
from tests.support import at, to_multiset, make_ledger_df, collect_row_multiset

SPEC = TableSpec(TableName("c", "the schema", "t"), "id", "incr", "modified")


def test_audit_reconciles_lake_files_with_ledger(spark, lake, folder):
    def make_source(day):
        return FrameSource(
            create_local_dataframe(
                spark, "id int, modified timestamp_ntz", [(1, at(day))]
            )
        )

    cutoff = datetime.now(UTC) + timedelta(hours=1)
    assert audit_lake(lake, cutoff).isEmpty()
    snapshot_run = ingest_full(lake, make_source(1), SPEC)
    valid_run, tampered_run = (
        ingest_table(lake, make_source(day), SPEC) for day in (2, 3)
    )
    manifest_path = Path(tampered_run.folder) / MANIFEST_FILE
    manifest_path.write_text(
        json.dumps(json.loads(manifest_path.read_text()) | {"rows_loaded": 7})
    )
    for checksum_file in manifest_path.parent.glob(".*.crc"):
        checksum_file.unlink()
    orphan_run = ingest_table(
        Lake(lake.root, FolderLedger(folder / "lost ledger")),
        make_source(4),
        SPEC,
        Run(),
    )

    expected = [
        (snapshot_run.folder, "ok"),
        (valid_run.folder, "ok"),
        (tampered_run.folder, "wrong_count"),
        (orphan_run.folder, "orphan"),
    ]
    assert collect_row_multiset(audit_lake(lake, cutoff)) == to_multiset(expected)
    files_df = list_landing_files(lake.root)
    deletable_df = deletable_files(
        files_df,
        list_orphan_folders(files_df, lake.ledger.read(), MANIFEST_FILE, cutoff),
        MANIFEST_FILE,
    )
    orphan_paths = [
        *Path(orphan_run.folder).glob("*.parquet"),
        Path(orphan_run.folder) / MANIFEST_FILE,
    ]
    assert collect_row_multiset(deletable_df, "file_path") == to_multiset(
        (str(path),) for path in orphan_paths
    )


def test_parse_object_accepts_only_a_single_complete_json_object(spark):
    # The malformed inputs are synthetic test data.
    valid_inputs = {
        '{"n": 1}': 1,
        ' {"n": -2}\n': -2,
        '{"n": 1, "n": 3}': 3,
        "{}": None,
        '{"n": 1.0}': None,
        '{"N": 1}': None,
    }
    invalid_inputs = [
        None,
        "",
        "null",
        "1",
        '{"n": 1}]',
        '{"n": 1},{"n": 2}',
        '{"n": 1} x',
        "{'n': 1}",
        '{"n": NaN}',
        '{"n": 1,}',
    ]
    parsed_df = create_local_dataframe(
        spark, "text string", [(text,) for text in (*valid_inputs, *invalid_inputs)]
    ).withColumn("raw", parse_object(F.col("text"), ["n"]))
    assert collect_row_multiset(
        parsed_df.select("text", F.col("raw").isNotNull(), json_integer(F.col("raw.n")))
    ) == to_multiset(
        [
            *((text, True, value) for text, value in valid_inputs.items()),
            *((text, False, None) for text in invalid_inputs),
        ]
    )


def test_watermark_repair_keeps_runs_committed_and_is_idempotent(spark, folder):
    ledger_df = make_ledger_df(
        spark,
        {"last_watermark_value": at(2)},
        {"last_watermark_value": at(2, 0, 0, 0, 1)},
    )
    repaired_ledger = FolderLedger(folder / "first")
    tolerance = timedelta(hours=24)
    assert collect_row_multiset(
        repair_watermarks(ledger_df, repaired_ledger, tolerance),
        "bad_runs",
        "new_watermark",
    ) == to_multiset([(1, at(2))])
    assert collect_row_multiset(
        repaired_ledger.read(), "load_status", "last_watermark_value"
    ) == to_multiset([("SUCCESS", at(2)), ("SUCCESS", None)])
    assert repair_watermarks(
        repaired_ledger.read(), FolderLedger(folder / "second"), tolerance
    ).isEmpty()


def test_redact_is_idempotent(spark):
    # The secrets are synthetic test data.
    df = create_local_dataframe(
        spark, "text string", [(f"a;myPwd={'é😀' * 50_000}&Token=;password=pwd=x)\n",)]
    )
    redacted_col = redact(F.col("text"))
    assert set(df.select(redacted_col, redact(redacted_col)).first()) == {
        "a;myPwd=***&Token=;password=***)\n"
    }
