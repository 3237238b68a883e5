"""Detect and mask credentials in documents.

Three fixed patterns are always reported. Any other value in a credential context is reported if its estimated guess
cost is high, which distinguishes `password: Xk2#vq9L` from `password: changeme`. The attack dictionary is the corpus
vocabulary. It stays in a DataFrame and is joined only with substrings of the candidate values. Documents without a
candidate value are never shuffled.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    left,
    lit,
    sha2,
    to_json,
    unhex,
)

from cartwake.llm.arrays import from_byte_buffer
from cartwake.llm.guess_cost import (
    PLACEHOLDER_WORDS,
    GuessCostEstimator,
    Segment,
    readings,
)
from cartwake.llm.kernels import (
    column,
    flat_map_kernel,
    to_kernel_text,
    flatten_struct,
    with_struct,
)
from cartwake.llm.words import LOWER_ALPHANUMERIC, TokenizedTexts
from cartwake.operators.columns import (
    aliased_columns,
    union_by_name,
    unique_column_name,
)
from cartwake.operators.keys import deduplicate_by_key
from cartwake.operators.skew import rank_by_count, skew_join
from cartwake.session import materialize

KINDS = ("assign", "access", "hex", "credential")
# About one billion guesses.
MIN_BITS = 30.0
MASK = "[SECRET]"

_MIN_WORD_LENGTH = 3
# Words are first looked up by a prefix (stem) of this length, to limit which substring lengths are generated.
_STEM_LENGTH = 5
_ROWS_PER_BATCH = 100_000

# Maps each kind to (pattern, minimum secret length). The secret is capture group 1.
_FIXED_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
_CREDENTIAL_NAMES = "pass(?:word|wd|phrase|code)|[_.-]pass|pwd|secret|token|credentials?|(?:api|access|auth|private|secret)[ _-]?key"
_VALUE = r"""(?:"([^"\n]+)"|'([^'\n]+)'|["']?([^\s"']*[^\s"',;.)\]}]))"""
_URL_PASSWORD = r"://[^\s/:@]*:([^\s/@]+)@"
# Credential contexts: an assignment or sentence, a command-line option, an HTTP header, and a URL password.
_CONTEXT_PATTERNS = [
    rf"""(?i)(?:{_CREDENTIAL_NAMES})["']?(?:[ \t]*(?::=|=>|[:=])| is:? )[ \t]*{_VALUE}""",
    rf"(?i)--(?:{_CREDENTIAL_NAMES}) +{_VALUE}",
    r"(?i)(?:bearer|authorization: *basic) +([\w+/=~.-]*[\w+/=~-])",
    _URL_PASSWORD,
]
# An unquoted call or subscript is code that fetches a credential, not a credential itself.
_FUNCTION_CALL = re.compile(
    r"""(?m)(?<!["'])[A-Za-z_][\w.]*+[(\[](?:["']|$|[\w.]*+(?:[,=]|[)\]]+(?![^\s.,;])))"""
)
# Matches any text the patterns above can match. Arrow evaluates it in linear time, and it filters out most texts.
_PREFILTER_PATTERN = rf"[0-9a-f]{{16}}|AKIA|://[^\s/:@]*:[^\s/@]+@|(?i:{_CREDENTIAL_NAMES}|bearer|authorization)"
_FINDINGS_SCHEMA = (
    "secrets array<struct<kind: string, start: int, end: int, guess_bits: double, patterns: array<string>,"
    " match_start: int>>, masked_text string, unpriced array<string>"
)


def rank_frequent_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Return each repeated, lowercased `word` of three or more letters with its frequency `rank`. Ties share a rank.

    All documents are counted, including duplicates. Words in a document's own candidate credentials are excluded, so
    a widely copied secret never enters the dictionary. Null texts and empty inputs produce no words.
    """
    partial_counts = flat_map_kernel(
        docs,
        _count_words,
        "word string, n long",
        to_kernel_text(text),
        slice_bytes=8 << 20,
    )
    counts = (
        partial_counts.groupBy("word")
        .agg(*aliased_columns(n="sum(n)", corpus="0"))
        .filter("n > 1")
    )
    return rank_by_count(
        materialize(counts, "word-counts"), "corpus", "word", "n"
    ).selectExpr("word", "place AS rank")


def _count_words(texts: pa.Array) -> dict:
    is_candidate = pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    sanitized = pa.array(
        map(_strip_credentials, texts.filter(is_candidate).to_pylist()), texts.type
    )
    words = TokenizedTexts(
        pa.concat_arrays([texts.filter(pc.invert(is_candidate)), sanitized]),
        LOWER_ALPHANUMERIC,
    )
    distinct, counts = from_byte_buffer(*words.joined).value_counts().flatten()
    distinct = pc.utf8_lower(pc.ascii_rtrim(distinct.cast(pa.string()), " "))
    is_valid_word = pc.match_substring_regex(
        distinct, rf"^[^0-9]{{{_MIN_WORD_LENGTH},}}$"
    )
    return {"word": distinct.filter(is_valid_word), "n": counts.filter(is_valid_word)}


def _strip_credentials(text: str) -> str:
    """Remove from `text` every occurrence of the words that appear in its candidate credentials."""

    def tokenize(fragment: str) -> list[bytes]:
        return fragment.encode().translate(LOWER_ALPHANUMERIC).split()

    spans = _find_credential_spans(text) | {
        (start, end) for _, start, end in _match_fixed_patterns(text)
    }
    secret_words = {word for start, end in spans for word in tokenize(text[start:end])}
    return (
        b" ".join(word for word in tokenize(text) if word not in secret_words).decode()
        if secret_words
        else text
    )


def find_secrets(
    docs: DataFrame,
    words: DataFrame | None = None,
    min_bits: float = MIN_BITS,
    text: str = "text",
) -> DataFrame:
    """Add `secrets`, ordered by start and then by kind, and `masked_text`, with the secrets replaced by `MASK`.

    Each secret has a `kind`, plus the `start` and exclusive `end` of its value in code points:

    - `assign`: 12 or more plain characters assigned to a password, secret, token or API key;
    - `access`: `AKIA` followed by 14 or more uppercase letters or digits;
    - `hex`: 16 or more lowercase hexadecimal digits;
    - `credential`: any other value in a credential context with a guess cost of at least `min_bits`, and any URL
      password that is not a placeholder. The estimate assumes the attacker knows common passwords and the `words`
      returned by `rank_frequent_words`.

    `match_start` is the offset of the full match: the keyword (`password`, `token`, etc.) for `assign`, and `start`
    for the other kinds. Only the value is masked.

    Secrets of different kinds may overlap. Those in a credential context also have `guess_bits` and the `patterns` of
    their lowest-cost segmentation. Each row and each value is scanned independently and in full. Null and empty texts
    have no secrets, and an empty input returns an empty DataFrame.
    """
    result_col, key_col, known_col = (
        unique_column_name(docs, name) for name in ("result", "key", "known")
    )
    scanned = with_struct(
        docs,
        result_col,
        partial(_scan, min_bits, words is not None),
        _FINDINGS_SCHEMA,
        to_kernel_text(text),
    )
    if words is not None:
        unscored_values = col(result_col)["unpriced"]
        pending = scanned.filter(unscored_values.isNotNull()).withColumn(
            key_col, unhex(sha2(to_json(unscored_values), 256))
        )
        pending = materialize(pending, "unpriced-documents")
        matched_words = _find_dictionary_words(
            pending.select(col(key_col).alias("key"), unscored_values.alias("texts")),
            words,
        ).toDF(key_col, known_col)
        # Duplicate documents share a join key, so spread them by their row index in the materialized files.
        indexed = pending.withColumn(
            result_col, pending.metadataColumn("_metadata")["row_index"]
        )
        enriched = skew_join(indexed, matched_words, [key_col], spread_by=[result_col])
        scored = with_struct(
            enriched,
            result_col,
            partial(_scan, min_bits, False),
            _FINDINGS_SCHEMA,
            to_kernel_text(text),
            col(known_col),
        )
        scanned = union_by_name(
            scanned.filter(unscored_values.isNull()), scored.drop(key_col, known_col)
        )
    masked_text = coalesce(col(result_col)["masked_text"], column(text))
    findings = (
        col(result_col).withField("masked_text", masked_text).dropFields("unpriced")
    )
    return flatten_struct(scanned.withColumn(result_col, findings), result_col)


def _scan(
    min_bits: float,
    wait_for_words: bool,
    texts: pa.Array,
    known: pa.ListArray | None = None,
) -> dict:
    """Scan each text for secrets, scoring its candidate values against the `known` dictionary words.

    If `wait_for_words` is set, texts with candidate values return only those values, for scoring in a later pass.
    """
    secrets = [[]] * len(texts)
    masked = [None] * len(texts)
    unscored_values = [None] * len(texts)
    for row in np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN)):
        spans = _find_credential_spans(text := texts[row].as_py())
        if spans and wait_for_words:
            unscored_values[row] = sorted({text[start:end] for start, end in spans})
            continue
        ranks = (
            {}
            if known is None
            else {entry["word"]: entry["rank"] for entry in known[row].as_py() or ()}
        )
        if findings := _detect_secrets(
            text, spans, GuessCostEstimator(ranks), min_bits
        ):
            secrets[row], masked[row] = findings, _mask_secrets(text, findings)
    return {"secrets": secrets, "masked_text": masked, "unpriced": unscored_values}


def _find_dictionary_words(values: DataFrame, words: DataFrame) -> DataFrame:
    """For each `key` in `values`, return the dictionary `words` that occur in any of its `texts`, with their ranks."""
    values = materialize(deduplicate_by_key(values, ["key"], ["texts"]), "values")
    lengths_by_stem = words.groupBy(left("word", lit(_STEM_LENGTH)).alias("word")).agg(
        collect_set(F.length("word"))
    )
    stems = skew_join(
        _explode_substrings(values, _iter_row_stems),
        lengths_by_stem.toDF("word", "lengths"),
        ["word"],
        ["key"],
        "inner",
    )
    candidates = values.join(
        stems.groupBy("key").agg(
            *aliased_columns(stems="collect_list(struct(word, lengths))")
        ),
        "key",
    )
    matched_words = skew_join(
        _explode_substrings(candidates, _iter_candidate_words),
        words,
        ["word"],
        ["key"],
        "inner",
    )
    return materialize(
        matched_words.groupBy("key").agg(
            *aliased_columns(known="collect_list(struct(word, rank))")
        ),
        "words-in-values",
    )


def _explode_substrings(
    values: DataFrame, extract_substrings: Callable[[dict], Iterable[str]]
) -> DataFrame:
    """Apply `extract_substrings` to each row and return the distinct (`key`, `word`) pairs."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            (row["key"], word)
            for batch in batches
            for row in batch.to_pylist()
            for word in extract_substrings(row)
        )
        for chunk in batched(pairs, _ROWS_PER_BATCH):
            yield pa.record_batch(
                list(zip(*set(chunk), strict=True)), names=["key", "word"]
            )

    return materialize(
        values.mapInArrow(explode_batches, "key binary, word string").distinct(),
        "substrings",
    )


def _iter_letter_runs(row: dict) -> Iterator[str]:
    variants = (variant for value in row["texts"] for variant in readings(value))
    return (
        run
        for variant in variants
        for run in re.findall(rf"[^\x00-`{{-\x7f]{{{_MIN_WORD_LENGTH},}}", variant)
    )


def _iter_run_stems(run: str) -> Iterator[tuple[int, str]]:
    sizes = range(_MIN_WORD_LENGTH, _STEM_LENGTH + 1)
    return (
        (start, run[start : start + size])
        for size in sizes
        for start in range(len(run) - size + 1)
    )


def _iter_row_stems(row: dict) -> Iterator[str]:
    return (stem for run in _iter_letter_runs(row) for _, stem in _iter_run_stems(run))


def _iter_candidate_words(row: dict) -> Iterator[str]:
    """At each matched stem, yield one substring for each length of the dictionary words with that stem."""
    lengths_by_stem = {stem["word"]: stem["lengths"] for stem in row["stems"]}
    for run in _iter_letter_runs(row):
        for start, stem in _iter_run_stems(run):
            for length in lengths_by_stem.get(stem, ()):
                if start + length <= len(run):
                    yield run[start : start + length]


def _find_value_spans(pattern: str, text: str) -> Iterator[tuple[int, int]]:
    return (match.span(match.lastindex) for match in re.finditer(pattern, text))


def _match_fixed_patterns(text: str) -> dict[tuple[str, int, int], int]:
    """Map each fixed-pattern match's (kind, value start, value end) to the start offset of the full match."""
    return {
        (kind, *match.span(1)): match.start()
        for kind, (pattern, min_length) in _FIXED_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    }


def _find_credential_spans(text: str) -> set[tuple[int, int]]:
    return {
        span
        for pattern in _CONTEXT_PATTERNS
        for span in _find_value_spans(pattern, text)
        if not _FUNCTION_CALL.match(text, span[0])
    }


def _is_placeholder(value: str, segments: list[Segment]) -> bool:
    """Return whether `value` is a variable reference, or only placeholder words, punctuation and repeated characters."""
    parts = (value[segment.start : segment.end].lower() for segment in segments)
    is_filler = (
        part in PLACEHOLDER_WORDS or re.fullmatch(r"[\W_]+|(.)\1++", part)
        for part in parts
    )
    return bool(re.match(r"\$[{A-Z]|[<{\[]|%[s(]", value)) or all(is_filler)


def _detect_secrets(
    text: str,
    spans: set[tuple[int, int]],
    estimator: GuessCostEstimator,
    min_bits: float,
) -> list[tuple]:
    match_starts = _match_fixed_patterns(text)
    url_password_spans = set(_find_value_spans(_URL_PASSWORD, text))
    fixed_pattern_spans = {(start, end) for _, start, end in match_starts}
    costs = {}
    estimate_cost = cache(estimator.cheapest)
    for start, end in spans:
        bits, segments = estimate_cost(value := text[start:end])
        costs[start, end] = bits, [segment.pattern for segment in segments]
        is_secret = (
            not _is_placeholder(value, segments)
            if (start, end) in url_password_spans
            else bits >= min_bits
        )
        if is_secret and (start, end) not in fixed_pattern_spans:
            match_starts["credential", start, end] = start
    secrets = sorted(
        match_starts, key=lambda secret: (secret[1], KINDS.index(secret[0]), secret[2])
    )
    return [
        (*secret, *costs.get(secret[1:], (None, None)), match_starts[secret])
        for secret in secrets
    ]


def _mask_secrets(text: str, secrets: list[tuple]) -> str:
    parts, cursor = [], 0
    for _, start, end, *_ in secrets:
        if start >= cursor:
            parts += text[cursor:start], MASK
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
