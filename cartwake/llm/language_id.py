"""Identify a document's language by finding the per-language PPM model that compresses it best.

Training uses all labelled documents: each task counts n-grams locally and Spark sums the partial counts. The immutable
context trees are unpruned and are sent to tasks in size-bounded parts, so scoring never shuffles or persists documents.
"""

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from cartwake.llm.arrays import to_list_array, factorize, slices
from cartwake.llm.kernels import (
    column,
    flat_map_kernel,
    to_kernel_text,
    flatten_struct,
    with_struct_from_parts,
)
from cartwake.llm.ppm import MAX_ORDER, ContextTree, iter_ngrams
from cartwake.operators.columns import quoted, unique_column_name
from cartwake.session import materialize

UNDETERMINED = "und"
ORDER = 3
# Context trees with this many nodes use less than 100 MB.
PART_NODES = 2_000_000
MIN_SCORE = 0.5
# Above this threshold, no language's model compresses the text at all.
MAX_BITS_PER_BYTE = 8.0

_SLICE_BYTES = 2 << 20
# Fixed-point unit for summing code lengths, so that a text's total does not depend on the other texts in its batch.
_BIT_FRACTION = 2.0**-24
_COUNTS_SCHEMA = "lang string, gram long, n long"


@dataclass(frozen=True)
class ModelPart:
    """A subset of the context tree branches. A branch contains all contexts of one language that end in the same byte.

    `trees` maps each language to the range of final bytes covered by this part, and a tree of those branches plus the
    empty context. The next byte's code length depends only on that tree, so each byte is scored by exactly one part.
    """

    trees: Mapping[str, tuple[range, ContextTree]]
    bytes_seen: Mapping[str, int]
    order: int

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits per language in this part, and its coded byte count over all parts."""
        costs, byte_counts = self._units(texts)
        return costs * _BIT_FRACTION, byte_counts

    def _units(
        self, texts: pa.Array, previous_costs: pa.ListArray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        costs = np.zeros((len(texts), len(self.bytes_seen)), np.int64)
        byte_counts = np.zeros(len(texts), np.int64)
        if previous_costs is not None:
            costs += previous_costs.flatten().to_numpy().reshape(costs.shape)
        trees = [
            (lang_index, *self.trees[name])
            for lang_index, name in enumerate(self.bytes_seen)
            if name in self.trees
        ]
        for ngrams, offsets in iter_ngrams(texts, self.order):
            (unique_ngrams, ngram_indices), has_ngrams = (
                factorize(pa.array(ngrams)),
                np.diff(offsets) > 0,
            )
            unique_ngrams = unique_ngrams.to_numpy()
            branch_ids = unique_ngrams >> 8 & 255
            for lang_index, branches, tree in trees:
                in_part = (branches.start <= branch_ids) & (branch_ids < branches.stop)
                ngram_costs = np.zeros(len(unique_ngrams), np.int64)
                ngram_costs[in_part] = np.rint(
                    tree.code_lengths(unique_ngrams[in_part]) / _BIT_FRACTION
                )
                costs[has_ngrams, lang_index] += np.add.reduceat(
                    ngram_costs.take(ngram_indices), offsets[:-1][has_ngrams]
                )
            byte_counts += np.diff(offsets)
        return costs, byte_counts

    def add_costs(
        self, texts: pa.Array, previous_costs: pa.ListArray | None = None
    ) -> list[pa.ListArray]:
        """Add this part's cost per text and language to `previous_costs`, returning the totals for the next part."""
        costs, _ = self._units(texts, previous_costs)
        return [to_list_array(costs.ravel(), np.full(len(texts), len(self.bytes_seen)))]

    def identify(
        self, texts: pa.Array, previous_costs: pa.ListArray | None = None
    ) -> dict:
        """Predict each text's language, given the `previous_costs` accumulated over all other parts."""
        best_indices = np.full(len(texts), len(self.bytes_seen))
        scores = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), np.nan)
        if self.bytes_seen:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            costs, byte_counts = self._units(
                texts.filter(has_letter),
                None if previous_costs is None else previous_costs.filter(has_letter),
            )
            bits = costs * _BIT_FRACTION
            log_scores = np.log2(list(self.bytes_seen.values())) - bits
            best_indices[has_letter] = log_scores.argmax(axis=1)
            scores[has_letter] = 1 / np.exp2(
                log_scores - log_scores.max(axis=1, keepdims=True)
            ).sum(axis=1)
            bits_per_byte[has_letter] = (
                bits[np.arange(len(bits)), best_indices[has_letter]] / byte_counts
            )
        languages = pa.array([*self.bytes_seen, UNDETERMINED]).take(best_indices)
        return {
            "lang_pred": languages,
            "score": scores,
            "bits_per_byte": pa.array(bits_per_byte, mask=np.isnan(bits_per_byte)),
        }


@dataclass(frozen=True)
class LanguageModel:
    """Materialized counts for all `nodes`, and each part's branch index range in `spans` (256 indices per language)."""

    nodes: DataFrame
    spans: list[slice]
    bytes_seen: Mapping[str, int]
    order: int

    def parts(self) -> Iterator[ModelPart]:
        """Lazily load the model parts in order. There is always at least one."""
        return map(self._part, self.spans)

    def _part(self, span: slice) -> ModelPart:
        branches = {
            language: branch_range
            for lang_index, language in enumerate(self.bytes_seen)
            if (
                branch_range := range(
                    max(span.start - 256 * lang_index, 0),
                    min(span.stop - 256 * lang_index, 256),
                )
            )
        }
        nodes = self.nodes.filter(col("lang").isin(list(branches)))
        for language, branch_range in branches.items():
            if len(branch_range) < 256:
                in_part = col("branch").isNull() | col("branch").between(
                    branch_range[0], branch_range[-1]
                )
                nodes = nodes.filter((col("lang") != language) | in_part)
        table = nodes.drop("branch").toArrow()

        def build_tree(language: str) -> ContextTree:
            lang_nodes = table.filter(pc.equal(table["lang"], language))
            return ContextTree(
                lang_nodes["node"].to_numpy(), lang_nodes["n"].to_numpy(), self.order
            )

        return ModelPart(
            {
                name: (branch_range, build_tree(name))
                for name, branch_range in branches.items()
            },
            self.bytes_seen,
            self.order,
        )


def fit_language_model(
    docs: DataFrame,
    order: int = ORDER,
    part_nodes: int = PART_NODES,
    lang: str = "lang",
    text: str = "text",
) -> LanguageModel:
    """Fit a model by counting contexts of up to `order` bytes in every text with a non-null `lang`.

    Rows are not deduplicated and counts are not pruned. Trees with more than `part_nodes` nodes are split into parts,
    which does not affect results. A part has at most that many nodes, or a single larger branch, plus one empty
    context. Up to order 3, UTF-8 limits a branch to fewer than a million nodes.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    labelled = docs.filter(column(lang).isNotNull())
    inputs = (to_kernel_text(text), column(lang).cast("string"))
    partial_counts = flat_map_kernel(
        labelled,
        partial(_count_ngrams, order),
        _COUNTS_SCHEMA,
        *inputs,
        slice_bytes=_SLICE_BYTES,
    )
    suffixes = ", ".join(
        f"gram & {256**length - 1}L | {256**length}L" for length in range(1, order + 2)
    )
    nodes = partial_counts.selectExpr(
        "lang", f"explode(array({suffixes})) AS node", "n"
    )
    nodes = materialize(
        nodes.groupBy("lang", "node").agg(F.sum("n").alias("n")), "context-counts"
    )
    # The empty context does not belong to any branch.
    nodes = nodes.withColumn(
        "branch", expr("IF(node < 512, NULL, shiftright(node, 8) & 255)")
    )
    branch_stats = (
        nodes.groupBy("lang", "branch").agg(F.count("*"), F.sum("n")).collect()
    )
    bytes_seen = dict(
        sorted(
            (language, byte_count)
            for language, branch, _, byte_count in branch_stats
            if branch is None
        )
    )
    branch_sizes = {language: np.zeros(256, np.int64) for language in bytes_seen}
    for language, branch, node_count, _ in branch_stats:
        branch_sizes[language][branch or 0] += node_count
    spans = (
        list(slices(np.concatenate(list(branch_sizes.values())), part_nodes))
        if branch_sizes
        else [slice(0, 0)]
    )
    return LanguageModel(nodes, spans, bytes_seen, order)


def _count_ngrams(order: int, texts: pa.Array, languages: pa.Array) -> dict:
    lang_names, lang_indices = factorize(languages)
    partial_counts = [np.zeros((3, 0), np.int64)]
    for lang_index in range(len(lang_names)):
        for ngrams, _ in iter_ngrams(texts.filter(lang_indices == lang_index), order):
            unique_ngrams, counts = pc.value_counts(ngrams).flatten()
            partial_counts.append(
                np.stack([np.full(len(counts), lang_index), unique_ngrams, counts])
            )
    lang_index, ngram, count = np.concatenate(partial_counts, axis=1)
    return {"lang": lang_names.take(lang_index), "gram": ngram, "n": count}


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred`, its posterior probability `score`, and the text's `bits_per_byte` in it.

    The prior is each language's share of the training bytes, and ties go to the first language by name. Texts that are
    null or contain no letters get `und`, score 0 and null `bits_per_byte`, as do all texts if the model is empty.

    Rows are scored independently, and empty input produces empty output. All model parts are applied in a single pass.
    """
    prediction_col = unique_column_name(docs, "found")
    schema = "lang_pred string, score double, bits_per_byte double"
    steps = ModelPart.add_costs, ModelPart.identify
    scored = with_struct_from_parts(
        docs,
        prediction_col,
        model.parts(),
        *steps,
        schema,
        to_kernel_text(text),
        _SLICE_BYTES,
    )
    return flatten_struct(scored, prediction_col)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    text: str = "text",
    max_bits_per_byte: float = MAX_BITS_PER_BYTE,
    languages: Collection[str] | None = None,
    found_as: str | None = None,
) -> DataFrame:
    """Filter `docs` to rows whose text contains a letter and whose predicted language scores at least `min_score`.

    The score is a probability over the trained languages only, so a text in an unseen script can still score 1. Such
    texts are detected and dropped because they exceed `max_bits_per_byte` even in their best language.

    If `languages` is set, only texts predicted to be in one of them are kept. Rows are unchanged unless `found_as`
    names a new or existing column for the predicted language. An empty model has no basis for scoring, so it drops only
    texts without letters and labels the rest `und`.
    """
    scored = identify_languages(
        docs.select(struct("*").alias("row"), column(text).alias("text")), model
    )
    is_confident = (col("bits_per_byte") <= max_bits_per_byte) & (
        col("score") >= min_score
    )
    filtered = scored.filter(
        is_confident if model.bytes_seen else col("text").rlike(r"\p{L}")
    )
    if languages is not None:
        filtered = filtered.filter(col("lang_pred").isin(list(languages)))
    if found_as:
        filtered = filtered.withColumn(
            "row", col("row").withField(quoted(found_as), col("lang_pred"))
        )
    return filtered.select("row.*")
