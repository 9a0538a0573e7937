import json
from types import SimpleNamespace

import pytest

from lakeferry import FolderLedger, session
from lakeferry.cli import main


def test_cli_ingests_and_audits_tables(spark, folder, capsys):
    spark.range(3).write.saveAsTable("from_command_line")
    lake_args = [
        "--landing-root",
        (folder / "landing").path,
        "--ledger",
        (folder / "ledger").path,
    ]
    common_args = [
        "--source-catalog",
        "spark_catalog",
        "--source-schema",
        "default",
        "--pk-columns",
        "id",
        "--load-type",
        "full",
    ]
    assert (
        main(
            ["ingest", *lake_args, *common_args, "--source-table", "from_command_line"],
            spark,
        )
        == 0
    )
    assert "SUCCESS\t3 rows" in capsys.readouterr().out

    (folder / "tables.json").write_text(
        json.dumps([{"source_table": "from_command_line"}, {"source_table": "absent"}])
    )
    assert (
        main(
            [
                "ingest",
                *lake_args,
                *common_args,
                "--tables",
                (folder / "tables.json").path,
                "--retries",
                "0",
            ],
            spark,
        )
        == 1
    )
    assert "2\tabsent\tFAILED" in capsys.readouterr().out
    assert (
        main(["checkpoint", *lake_args[2:]], spark)
        == main(["recover", *lake_args], spark)
        == 0
    )
    assert FolderLedger(folder / "ledger").read_parts()[0].count() == 3
    assert main(["audit", *lake_args], spark) == 0


def test_cli_ingests_files_incrementally_using_file_index(spark, folder, capsys):
    spark.sql("SELECT 1 AS id, timestamp_ntz '2025-03-01' AS modified").write.parquet(
        (folder / "tables/s/t").path
    )
    paths = [
        (folder / name).path for name in ("landing", "ledger", "tables", "indexes")
    ]
    command = [
        "ingest",
        "--landing-root",
        paths[0],
        "--ledger",
        paths[1],
        "--files",
        *paths[2:],
    ]
    command += "--source-catalog c --source-schema s --source-table t --pk-columns id --load-type incr".split()
    for expected_count in (1, 0):
        assert (
            main(
                [
                    *command,
                    "--watermark-column",
                    "modified",
                    "--time-limit-seconds",
                    "600",
                ],
                spark,
            )
            == 0
        )
        assert f"SUCCESS\t{expected_count} rows" in capsys.readouterr().out


def test_builtin_job_writes_output(spark, sample_data, folder):
    assert (
        main(
            [
                "job",
                "last_watermarks",
                "--data-dir",
                sample_data,
                "--output",
                (folder / "out").path,
            ],
            spark,
        )
        == 0
    )
    assert "watermark" in spark.read.parquet((folder / "out").path).columns


def test_workspaces_use_unique_paths_under_checkpoint_dir(spark):
    first, second = (session.new_workspace(spark, "job") for _ in range(2))
    assert first.path != second.path
    assert first.path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_new_workspace_raises_on_cluster_without_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_workspace(
            SimpleNamespace(conf={}, sparkContext=stub_context), "job"
        )
