"""Fill-in-the-middle (FIM) transformation of training documents.

See Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022). A document is split at two
boundaries located by `line_chunks`, and the middle span is moved to the end. All random choices derive from a hash of
the document id, so task retries are deterministic. No shuffle is needed: each task has its own cache.
"""

from dataclasses import astuple, dataclass
from functools import partial, reduce
from itertools import product
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    sha2,
    struct,
    substr,
    substring,
    substring_index,
    when,
)

from cartwake.llm.kernels import column, to_kernel_text, flatten_struct, with_struct
from cartwake.llm.line_chunks import (
    CACHE_BYTES,
    ChunkCache,
    Unit,
    UnitIndex,
    chunk_texts,
)
from cartwake.operators.columns import unique_column_name

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"


@dataclass(frozen=True)
class Sentinels:
    """Tokens that precede the three spans. They must not contain or overlap each other, or parsing is ambiguous."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        for (i, left), (j, right) in product(enumerate(astuple(self)), repeat=2):
            if (
                i != j
                and left in right
                or any(
                    right.startswith(left[offset:]) for offset in range(1, len(left))
                )
            ):
                raise ValueError(f"the sentinels {left!r} and {right!r} overlap")


def transform_for_infilling(
    docs: DataFrame,
    seed: int = 0,
    fim_percent: int = 50,
    spm_percent: int = 50,
    sentinels: Sentinels = Sentinels(),
    key: str = "doc_id",
    text: str = "text",
    memo_bytes: int = CACHE_BYTES,
    unit: Unit = "line",
) -> DataFrame:
    """Add `n_lines`, `form`, `prefix_chars`, `middle_chars` (in code points) and the transformed `fim_text`.

    Four pseudorandom numbers are derived from the SHA-256 of `seed:key`. Two select the split points among the
    `n_lines` + 1 line boundaries, so any span may be empty. The other two select `fim_percent` of the documents for
    transformation and assign `spm_percent` of those the form `spm` (suffix, prefix, middle) instead of `psm`. The
    remaining documents, empty texts and texts that already contain a sentinel are `plain`: they are left unchanged and
    have null span lengths.

    A model trained only on whole lines cannot complete a partial line. Set `unit` to `word` or `character` to split on
    those boundaries instead; the count column is then `n_words` or `n_characters`.

    A null text or key is treated as empty. Each row is processed whole and independently, so duplicate rows get
    identical results and empty input produces an empty DataFrame. `memo_bytes` limits the size of each task's cache and
    does not affect the output.
    """
    full_text = to_kernel_text(text)
    result_col = unique_column_name(docs, "result")
    digest = sha2(concat(lit(f"{seed}:"), to_kernel_text(key)), 256)
    draws = [
        conv(substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]
    split_kernel = partial(_choose_split_points, ChunkCache(memo_bytes, unit))
    split_df = with_struct(
        docs,
        result_col,
        split_kernel,
        "units long, start long, end long",
        full_text,
        *draws[:2],
    )

    has_sentinel = reduce(or_, map(full_text.contains, astuple(sentinels)))
    is_plain = (full_text == "") | has_sentinel | (draws[2] % 100 >= fim_percent)
    selected_form = (
        when(is_plain, PLAIN)
        .when(draws[3] % 100 < spm_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    num_units, start, end, form = (
        col(result_col)[name] for name in ("units", "start", "end", "form")
    )
    prefix, suffix, middle = (
        concat(lit(sentinel), substr(full_text, *(arg.cast("int") for arg in span)))
        for sentinel, span in zip(
            astuple(sentinels), [(lit(1), start), (end + 1,), (start + 1, end - start)]
        )
    )
    context = when(form == PREFIX_FIRST, concat(prefix, suffix)).otherwise(
        concat(suffix, prefix)
    )
    fields = struct(
        num_units.alias(f"n_{unit}s"),
        form.alias("form"),
        when(form != PLAIN, start).alias("prefix_chars"),
        when(form != PLAIN, end - start).alias("middle_chars"),
        when(form != PLAIN, concat(context, middle))
        .otherwise(full_text)
        .alias("fim_text"),
    )
    with_form_df = split_df.withColumn(
        result_col, col(result_col).withField("form", selected_form)
    )
    return flatten_struct(with_form_df.withColumn(result_col, fields), result_col)


def _choose_split_points(memo: ChunkCache, texts: pa.Array, *draws: pa.Array) -> dict:
    splits = []
    for chunks, *row_draws in zip(
        chunk_texts(texts), *(values.to_pylist() for values in draws), strict=True
    ):
        unit_index = UnitIndex([memo.summary(chunk) for chunk in chunks])
        splits.append(
            (
                unit_index.count,
                *sorted(
                    unit_index.end_of(draw % (unit_index.count + 1))
                    for draw in row_draws
                ),
            )
        )
    return dict(zip(("units", "start", "end"), zip(*splits, strict=True), strict=True))


def restore_text(
    fim_text_col: str = "fim_text",
    form_col: str = "form",
    sentinels: Sentinels = Sentinels(),
) -> Column:
    """Reconstruct the original text from the transformed text and its form."""
    transformed = column(fim_text_col)

    def extract_between(start: str, end: str) -> Column:
        return substring_index(substring_index(transformed, end, 1), start, -1)

    prefix, suffix, middle = astuple(sentinels)
    middle_text = substring_index(transformed, middle, -1)
    return (
        when(
            column(form_col) == PREFIX_FIRST,
            concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            column(form_col) == SUFFIX_FIRST,
            concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
        .otherwise(transformed)
    )
