from lakeferry.quality.profile import profile_table
from lakeferry.quality.reconcile import find_mismatched_days
from lakeferry.sources.local import create_local_dataframe
from tests.support import at, to_multiset, collect_row_multiset


def test_checksums_detect_changed_and_duplicated_rows(spark):
    schema = "a int, b int, modified timestamp_ntz"
    matching_rows = [(1, 1, at(1)), (1, 1, at(1))]
    null_timestamp_row = (1, 1, None)
    source_df = create_local_dataframe(
        spark,
        schema,
        [
            *matching_rows,
            (1, None, at(2)),
            (1, 1, at(3)),
            (1, 1, at(3)),
            (2, 2, at(4)),
            null_timestamp_row,
        ],
    )
    landed_df = create_local_dataframe(
        spark,
        schema,
        [
            *matching_rows,
            (None, 1, at(2)),
            (2, 2, at(3)),
            (2, 2, at(3)),
            *[(2, 2, at(4))] * 2,
        ],
    )
    assert collect_row_multiset(
        find_mismatched_days(source_df, landed_df, "modified"), "day", "finding"
    ) == to_multiset(
        [
            (at(2).date(), "different_rows"),
            (at(3).date(), "different_rows"),
            (at(4).date(), "extra_rows"),
            (None, "missing_rows"),
        ]
    )


def test_profiles_columns_of_any_type(spark):
    df = spark.sql(
        """SELECT `a.b`, bytes, map('k', 1) AS pairs, parse_json('{}') AS document, items
           FROM VALUES ('é😀', X'FF', array(1)), ('', X'FE', array(1)), (NULL, X'FE', NULL)
           AS t(`a.b`, bytes, items)"""
    )
    assert collect_row_multiset(profile_table(df)) == to_multiset(
        [
            ("a.b", 3, 1, 2, 1, 2),
            ("bytes", 3, 0, 2, 2, None),
            ("pairs", 3, 0, 1, 3, None),
            ("document", 3, 0, 1, 3, None),
            ("items", 3, 1, 1, 2, None),
        ]
    )
