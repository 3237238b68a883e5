from datetime import date

import pytest

from cartwake.errors import DuplicateKeysError, MissingColumnsError
from cartwake.operators.columns import (
    blanks_to_null,
    conform_to_schema,
    exclude_rows,
    filter_since,
    map_columns,
    require_columns,
)
from cartwake.operators.keys import (
    prepare_merge_batch,
    merge_rows,
    deduplicate_by_key,
    require_unique,
)
from cartwake.schemas import DATE, STRING, build_struct
from tests.builders import collect_sorted_rows, make_df


def test_normalizes_headers_before_mapping(spark):
    df = make_df(
        spark,
        "` Order\xa0ID` string, `Order ID` string, `a.b` string",
        [("left", "right", "x")],
    )
    column_mapping = {"Order ID": "order_id", "Absent": "absent"}
    assert map_columns(df, column_mapping).first().asDict() == {"order_id": "left"}
    assert map_columns(df, column_mapping, keep_others=True).columns == [
        "order_id",
        "a.b",
    ]


def test_conform_to_schema_reorders_adds_and_drops_columns(spark):
    result = conform_to_schema(
        make_df(spark, "extra int, b string", [(1, "x")]),
        build_struct(a=DATE, b=STRING),
    )
    assert result.dtypes == [("a", "date"), ("b", "string")]
    assert collect_sorted_rows(result) == [(None, "x")]


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="lines lacks required columns: a, c"):
        require_columns(make_df(spark, "b int", []), ["a", "b", "c"], "lines")


def test_filter_since_matches_on_any_existing_date_column(spark):
    earlier = date(2026, 2, 28)
    cutoff = date(2026, 3, 31)
    df = make_df(
        spark,
        "id int, a date, b date",
        [
            (1, earlier, cutoff),
            (2, cutoff, None),
            (3, earlier, earlier),
            (4, None, None),
        ],
    )
    assert collect_sorted_rows(
        filter_since(df, ["a", "b", "absent"], cutoff), "id"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(
        filter_since(df, ["a"], cutoff, months_back=1), "id"
    ) == [(1,), (2,), (3,)]
    assert filter_since(df, ["absent"], cutoff).count() == 4


def test_exclude_rows_keeps_nulls_and_blanks_become_null(spark):
    df = make_df(
        spark,
        "priority string",
        [(" Undefined  (71)",), (None,), ("nan",), (" Normal",)],
    )
    assert collect_sorted_rows(
        blanks_to_null(exclude_rows(df, "priority", ["Undefined (71)"]))
    ) == [(None,), (None,), (" Normal",)]


def test_deduplicate_keeps_one_entire_row_per_key(spark):
    df = make_df(
        spark,
        "key string, seq int, value string",
        [("a", 2, None), ("a", 1, "x"), ("a", None, "y")],
    )
    assert collect_sorted_rows(deduplicate_by_key(df, ["key"], ["seq"])) == [
        ("a", None, "y")
    ]
    assert collect_sorted_rows(
        deduplicate_by_key(df, ["key"], ["seq"], keep="last")
    ) == [("a", 2, None)]


def test_require_unique_reports_duplicate_keys(spark):
    df = make_df(spark, "key string", [("a",), ("b",), ("b",)])
    with pytest.raises(DuplicateKeysError, match="key='b', occurrences=2"):
        require_unique(df, ["key"], "the review")


class TestMerge:
    @pytest.fixture
    def stored(self, spark):
        return make_df(
            spark,
            "key string, a string, b string, at int",
            [("1", "x", "y", 5), ("2", "x", "y", None)],
        )

    def test_overwrites_with_nulls_and_preserves_omitted_columns(self, spark, stored):
        rows = [("1.0", "z", 1), (" 1", None, 2), ("nan", "q", 3), ("3", "n", 4)]
        batch = prepare_merge_batch(
            make_df(spark, "key string, a string, seq int", rows), "key", ["seq"]
        ).drop("seq")
        merged = merge_rows(stored, batch, ["key"])
        assert collect_sorted_rows(merged, "key", "a", "b") == [
            ("1", None, "y"),
            ("2", "x", "y"),
            ("3", "n", None),
        ]
        assert collect_sorted_rows(
            merge_rows(merged, batch, ["key"])
        ) == collect_sorted_rows(merged)

    def test_key_only_batch_inserts_without_updating(self, spark, stored):
        merged = merge_rows(
            stored, make_df(spark, "key string", [("1",), ("3",)]), ["key"]
        )
        assert collect_sorted_rows(merged) == [
            *collect_sorted_rows(stored),
            ("3", None, None, None),
        ]

    @pytest.mark.parametrize(("at", "winner"), [(4, "x"), (5, "new"), (6, "new")])
    def test_keeps_stored_row_only_if_strictly_newer(self, spark, stored, at, winner):
        batch = make_df(
            spark, "key string, a string, at int", [("1", "new", at), ("2", "new", at)]
        )
        assert collect_sorted_rows(
            merge_rows(stored, batch, ["key"], newer_by=["at"]), "key", "a"
        ) == [("1", winner), ("2", "new")]

    @pytest.mark.parametrize("columns", ["a string", "key string, unheard_of string"])
    def test_rejects_batch_with_missing_key_or_unknown_column(
        self, spark, stored, columns
    ):
        with pytest.raises(MissingColumnsError):
            merge_rows(stored, make_df(spark, columns, []), ["key"])
