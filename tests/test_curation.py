import pytest

from lakeferry import FrameSource, Run, TableName, TableSpec, ingest_table
from lakeferry.curation.compact import compact_by_date
from lakeferry.curation.drift import detect_schema_drift
from lakeferry.curation.links import resolve_links
from lakeferry.curation.merge import UpsertedTable, merge_landed_table
from lakeferry.operators.audit import AUDIT_COLUMNS, add_audit_columns
from lakeferry.sources.local import create_local_dataframe
from lakeferry.storage.stored_table import StoredTable
from tests.support import at, to_multiset, collect_row_multiset

TABLE_NAME = TableName("c", "s", "t")
SPEC = TableSpec(TABLE_NAME, "id", "incr", "modified")


def resolve_link_chain(links, start):
    visited, current = set(), start
    while current in links and links[current] is not None:
        if current in visited:
            return "loop", None, None
        visited.add(current)
        current = links[current]
    return (
        ("resolved", current, len(visited))
        if current in links
        else ("dangling", None, None)
    )


def test_resolve_links_handles_long_chains_cycles_and_dangling_links(spark, folder):
    links = {node: node + 1 for node in range(700)} | {700: None}
    links |= {node: node + 1 for node in range(1000, 1070)}
    links |= {node: node + 1 for node in range(2000, 2050)} | {
        2050: 2034,
        -1: -1,
        -2: -3,
        -3: -2,
    }
    links |= {node: 350 for node in range(3000, 3400)}
    resolved_df = resolve_links(
        create_local_dataframe(spark, "id bigint, link bigint", links.items()),
        "id",
        "link",
        folder,
    )
    assert collect_row_multiset(resolved_df) == to_multiset(
        (start, *resolve_link_chain(links, start)) for start in links
    )
    assert len(folder.children()) <= 7


def test_schema_drift_across_increments_is_merged_on_read_and_reported(spark, lake):
    first_df = create_local_dataframe(
        spark, "id int, modified timestamp_ntz, gone string", [(1, at(1), "x")]
    )
    second_df = create_local_dataframe(
        spark, "new boolean, modified timestamp_ntz, id bigint", [(True, at(2), 2**40)]
    )
    ingest_table(lake, FrameSource(first_df), SPEC, Run("r1", at(3)))
    ingest_table(lake, FrameSource(second_df), SPEC, Run("r2", at(4)))
    assert collect_row_multiset(
        lake.read(TABLE_NAME), "id", "gone", "new"
    ) == to_multiset([(1, "x", None), (2**40, None, True)])
    assert collect_row_multiset(detect_schema_drift(lake, TABLE_NAME)) == to_multiset(
        [
            ("r2", "id", "retyped", "int", "bigint"),
            ("r2", "gone", "dropped", "string", None),
            ("r2", "new", "added", None, "boolean"),
        ]
    )


def test_merge_uses_primary_key_from_manifest(spark, lake, folder):
    schema = "a int, b string, modified timestamp_ntz"
    spec = TableSpec(TABLE_NAME, "b, a", "incr", "modified")
    ingest_table(
        lake,
        FrameSource(
            create_local_dataframe(spark, schema, [(1, None, at(1)), (1, "", at(1))])
        ),
        spec,
        Run("z", at(5)),
    )
    ingest_table(
        lake,
        FrameSource(
            create_local_dataframe(spark, schema, [(1, None, at(2)), (1, None, at(3))])
        ),
        spec,
        Run("a", at(6)),
    )
    merged_df = merge_landed_table(lake, TABLE_NAME, StoredTable(folder / "merged"))
    assert collect_row_multiset(merged_df.drop(*AUDIT_COLUMNS)) == to_multiset(
        [(1, None, at(3)), (1, "", at(1))]
    )


def test_merge_raises_without_recorded_primary_key(spark, lake, folder):
    ingest_table(lake, FrameSource(spark.range(2)), TableSpec(TABLE_NAME, "", "full"))
    with pytest.raises(ValueError, match="no key"):
        merge_landed_table(lake, TABLE_NAME, StoredTable(folder / "merged"))


def test_upsert_replaces_entire_rows_and_is_order_independent_and_idempotent(
    spark, folder
):
    def make_batch(run, *rows):
        return add_audit_columns(
            create_local_dataframe(spark, "id int, value string", rows), SPEC, run
        )

    first_df = make_batch(Run("z", at(1)), (1, "old"), (2, "kept"))
    second_df = make_batch(Run("a", at(2)), (1, None))
    simultaneous_df = make_batch(Run("b", at(2)), (3, "new"))
    table = UpsertedTable(folder, ["id"])
    for batch_df in (second_df, first_df, simultaneous_df, first_df):
        table.apply(batch_df)
    assert collect_row_multiset(table.read().drop(*AUDIT_COLUMNS)) == to_multiset(
        [(1, None, "z", "a"), (2, "kept", "z", "z"), (3, "new", "b", "b")]
    )


def test_compaction_writes_one_file_per_date_and_is_idempotent(spark, folder):
    first_df, second_df, third_df = (
        add_audit_columns(spark.range(0, 50, 1, 8), SPEC, Run(started_at=at(day)))
        for day in (1, 1, 2)
    )
    landed_df = first_df.union(first_df).union(second_df).union(third_df)
    table = StoredTable(folder)
    for _ in range(2):
        compacted_df = compact_by_date(landed_df, table)
        assert (compacted_df.count(), len(compacted_df.inputFiles())) == (150, 2)
