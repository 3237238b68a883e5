"""Size optimizations for shuffling and upserting wide rows preserve the data."""

import random

import pytest
from pyspark.sql.functions import desc

from cartwake.operators.keys import merge_rows
from cartwake.operators.packed_texts import with_texts_packed
from cartwake.sinks.tables import Table
from tests.builders import make_df


def test_packing_round_trips_arbitrary_strings(spark):
    # Synthetic test strings; the last two are deliberately invalid UTF-8.
    texts = [
        None,
        b"",
        b" ",
        b"null",
        b"a\x1fb",
        b"\x1e",
        b"\x00\n",
        "نص😀".encode(),
        b"\xc3",
        b"\xa9",
    ]
    pairs = [(first, second) for first in texts for second in texts]
    df = make_df(
        spark,
        "id int, a binary, b binary",
        [(row_id, *pair) for row_id, pair in enumerate(pairs)],
    )
    df = df.selectExpr("string(a) AS `a.b`", "id", "string(b) AS _joined")
    sorted_df = with_texts_packed(
        df, lambda packed_df: packed_df.orderBy(desc("id")), used=["id"]
    )
    assert sorted_df.dtypes == df.dtypes
    assert (
        list(
            map(
                tuple,
                sorted_df.selectExpr("binary(`a.b`)", "binary(_joined)").collect(),
            )
        )
        == pairs[::-1]
    )


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("keys", [["key"], ["key", "part"]])
def test_file_level_upsert_matches_merge_rows_with_null_and_duplicate_keys(
    spark, tmp_path, keys, match_nulls
):
    rng = random.Random(5)
    key_values = [None, "", *"abcdefgh"]

    def make_row(key: str | None) -> tuple:
        return (
            key,
            rng.choice([None, 1]),
            rng.choice([None, 1, 2]),
            rng.choice([None, "", "x", "\x1f"]),
        )

    schema = "key string, part int, at int, new string"
    table = Table(spark, str(tmp_path), rewrite_below=0, file_bytes=1_000)
    target_df = make_df(
        spark,
        f"{schema}, old string",
        [(*make_row(key), "kept") for key in key_values[:7] * 3],
    )
    target_df = table.replace(target_df.coalesce(1))
    batch_df = make_df(spark, schema, list(map(make_row, key_values)))
    merge_args = batch_df, keys, ["at"], match_nulls, "action"
    actual_df = table.upsert(*merge_args)
    expected_df = merge_rows(target_df, *merge_args)
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(actual_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )
