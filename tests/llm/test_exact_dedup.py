import re
from collections import Counter

import pytest
from pyspark.sql.functions import length, spark_partition_id

from cartwake.llm.exact_dedup import (
    drop_exact_copies,
    group_exact_copies,
    lower_ascii,
    md5_bytes,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
@pytest.mark.parametrize(
    "content_hash", [md5_bytes, lambda text: length(text) % 2], ids=["md5", "colliding"]
)
def test_duplicate_groups_match_brute_force_with_skew_and_hash_collisions(
    spark, keep, best, content_hash
):
    texts = EDGE_CASE_TEXTS + ["Été", "été", "ÉTé", "a b", "a  b"]
    texts += [("Hot text", "hot TEXT", f"text {i % 700}")[i % 3] for i in range(2_400)]
    ids_by_text = {}
    for doc_id, text in enumerate(texts):
        ids_by_text.setdefault((text or "").encode().lower(), []).append(doc_id)
    actual = collect_by_id(
        group_exact_copies(
            documents(spark, texts), keep, lower_ascii, content_hash=content_hash
        )
    )
    assert {
        doc_id: (row["text"], row["keep_id"], row["group_size"], row["kept"])
        for doc_id, row in actual.items()
    } == {
        doc_id: (texts[doc_id], best(group), len(group), doc_id == best(group))
        for group in ids_by_text.values()
        for doc_id in group
    }


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    rows = [
        (2, "a"),
        (2, "a"),
        (None, "a"),
        (3, "A"),
        (None, "b"),
        (None, "b"),
        (4, None),
        (5, ""),
    ]
    assert Counter(drop_exact_copies(documents(spark, rows)).collect()) == Counter(
        [(2, "a"), (3, "A"), (None, "b"), (4, None)]
    )


def test_hot_key_is_spread_across_partitions_without_python_udfs(
    spark, configure, capsys
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = spark.range(24_000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'hot', string(id)) AS text"
    )
    groups_df = group_exact_copies(docs)
    assert (
        max(
            size
            for _, size in groups_df.groupBy(spark_partition_id()).count().collect()
        )
        < 4_500
    )
    groups_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
