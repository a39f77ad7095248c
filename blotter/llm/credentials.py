"""Secret detection and redaction for text.

Three patterns detect secrets by format alone. Any other value in a credential context counts as a
secret only if it is hard to guess, which leaves placeholders like `changeme` in the text.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from blotter.llm.batches import (
    lengths_to_offsets,
    null_to_empty,
    apply_text_udf,
    cache_per_worker,
    iter_chunk_slices,
)
from blotter.llm.documents import nest_rows, unnest_rows_with_text
from blotter.llm.guessing import GuessCostEstimator
from blotter.storage.scratch import materialize, scratch_scope

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "password")

# Threshold in log10(guesses). A value this hard to guess is assumed not to be a placeholder.
MIN_GUESS_COST = 7.0

REDACTED = "[REDACTED]"

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_LENGTH = 6
_PATTERNS_BY_KIND = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}

# Credential keywords in English, German, French and Spanish.
_SECRET_NAME_PATTERN = (
    r"(?:pass(?:word|wd|phrase|code|wort)|pwd|[_.-]pass|secret|token|credentials?|kennwort"
    r"|mot de passe|contraseña|(?:api|access|secret|private|auth)[_ -]?key)"
)
_SECRET_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"'`]*[^\s"'`.,;)]))"""
_CONTEXT_PATTERNS = [
    re.compile(pattern, re.ASCII | re.IGNORECASE)
    for pattern in (
        rf"""{_SECRET_NAME_PATTERN}["']?[ \t]*(?::=|=>|[:=])[ \t]*{_SECRET_VALUE_PATTERN}""",
        rf"--{_SECRET_NAME_PATTERN}[ \t]+{_SECRET_VALUE_PATTERN}",
        r"://[^\s/:@]*:([^\s/@]+)@",
        r"""authorization["']?: *["']?(?:bearer|basic) +([A-Za-z0-9+/_.~=-]+)""",
    )
]
# In prose, require a digit or symbol to distinguish a secret from an ordinary word.
_PROSE_PATTERN = re.compile(
    rf"{_SECRET_NAME_PATTERN} (?:is|was|ist|est|es):? +{_SECRET_VALUE_PATTERN}",
    re.ASCII | re.IGNORECASE,
)
_DIGIT_OR_SYMBOL_PATTERN = re.compile(r"[0-9@#$%&*+_]\w|\w[0-9]")

# Variables, templates, function calls and lookups reference a secret without containing it.
_REFERENCE_PATTERN = re.compile(r"[$%]?[{(<\[]|\$[A-Z_]+$|[A-Za-z_.]+[(\[]")

# No pattern spans lines, so Arrow's linear-time regex engine can drop most lines before Python.
_PREFILTER_PATTERN = "|".join(
    [pattern.pattern for pattern in _PATTERNS_BY_KIND.values()]
    + [
        f"(?i:{pattern.pattern})"
        for pattern in (_ASSIGNMENT_PATTERN, *_CONTEXT_PATTERNS, _PROSE_PATTERN)
    ]
)

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "value_start": pa.int32(),
            "guess_cost": pa.float64(),
        }
    )
)


def find_secrets(
    docs_df: DataFrame,
    words: Iterable[str] = (),
    min_guess_cost: float = MIN_GUESS_COST,
) -> DataFrame:
    """Return each row's `doc_id` and all `secrets` in its text, sorted by start and then kind.

    Each secret has a `kind`, a `start` and an exclusive `end` in code points, and a `value_start`
    marking where the sensitive value begins. The kinds are:

    - `assign`: a keyword like `password` or `token` with a value of six characters or more.
    - `access`: `AKIA` followed by 16 or more uppercase letters and digits.
    - `hex`: 24 or more lowercase hexadecimal digits.
    - `password`: any other value in a credential context whose `guess_cost`, given the attack
      dictionary `words`, is at least `min_guess_cost`. `assign` matches also report this cost.

    Null and empty texts have no secrets. Ids may be null or duplicated. Other columns are ignored.
    """
    scan = _build_scanner(docs_df.sparkSession, words, min_guess_cost)
    spans_type = from_arrow_type(_SPANS_TYPE).simpleString()
    spans = apply_text_udf(
        lambda texts: pa.array(scan(texts), _SPANS_TYPE), col("text"), spans_type
    )
    return docs_df.select("doc_id", spans.alias("secrets"))


def redact_secrets(
    docs_df: DataFrame,
    words: Iterable[str] = (),
    min_guess_cost: float = MIN_GUESS_COST,
) -> DataFrame:
    """Replace each contiguous span of secret values with `REDACTED`, keeping all rows and columns.

    Updates `n_chars` if the column exists. Rows without secrets are unchanged.
    """
    scan = _build_scanner(docs_df.sparkSession, words, min_guess_cost)

    def redact(texts: pa.Array) -> pa.Array:
        redacted_texts = [
            _redact_text(text.as_py(), secrets) if secrets else None
            for text, secrets in zip(texts, scan(texts))
        ]
        return pa.array(redacted_texts, pa.string())

    nested_df = nest_rows(
        docs_df, redacted=apply_text_udf(redact, col("text"), "string")
    )
    return unnest_rows_with_text(nested_df, col("redacted"))


def find_common_words(docs_df: DataFrame, n_words: int = 20_000) -> list[str]:
    """Return the corpus's most frequent words of 3 to 20 letters, for an attack dictionary."""
    texts_df = docs_df.select(make_valid_utf8(null_to_empty("text")).alias("text"))
    partial_counts_df = texts_df.mapInArrow(_count_words, "word string, n long")
    with scratch_scope():
        counts_df = materialize(
            partial_counts_df.groupBy("word").agg(F.sum("n").alias("n")), "words"
        )
        # Without a minimum count, every task would send its own top words to the driver.
        histogram = counts_df.groupBy("n").count().orderBy(desc("n")).take(n_words)
        running_totals = accumulate(bin_size for _, bin_size in histogram)
        min_count = next(
            (
                row.n
                for row, total in zip(histogram, running_totals)
                if total >= n_words
            ),
            0,
        )
        top_words_df = counts_df.where(col("n") >= min_count).orderBy(desc("n"), "word")
        return [row.word for row in top_words_df.take(n_words)]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["text"], 8 << 20):
            value_counts = (
                pc.ascii_split_whitespace(batch["text"][row_slice])
                .flatten()
                .value_counts()
            )
            words = pc.utf8_lower(value_counts.field("values"))
            word_counts = pa.record_batch(
                [words, value_counts.field("counts")], ["word", "n"]
            )
            yield word_counts.filter(pc.match_substring_regex(words, r"^\pL{3,20}$"))


def _build_scanner(
    spark: SparkSession, words: Iterable[str], min_guess_cost: float
) -> Callable[[pa.Array], list[list[tuple]]]:
    """Build an executor-side function that lists each text's secrets as `_SPANS_TYPE` tuples."""
    get_estimator = cache_per_worker(spark, GuessCostEstimator, list(words))

    def scan(texts: pa.Array) -> list[list[tuple]]:
        spans_by_row = [[] for _ in texts]
        for row_index, offset, line in _iter_candidate_lines(texts):
            spans_by_row[row_index] += [
                (kind, offset + start, offset + end, offset + value_start, cost)
                for kind, start, end, value_start, cost in _find_secret_spans(
                    line, get_estimator(), min_guess_cost
                )
            ]
        return spans_by_row

    return scan


def _iter_candidate_lines(texts: pa.Array) -> Iterator[tuple[int, int, str]]:
    """Iterate over (row index, code point offset, line) for lines that may contain a secret."""
    lines_by_row = pc.split_pattern(texts, "\n")
    row_indices = pc.list_parent_indices(lines_by_row).to_numpy()
    lines = lines_by_row.flatten()
    candidates = pc.indices_nonzero(
        pc.match_substring_regex(lines, _PREFILTER_PATTERN)
    ).to_numpy()
    offsets = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    line_offsets = (
        offsets[candidates]
        - offsets[np.searchsorted(row_indices, row_indices[candidates])]
    )
    return zip(
        row_indices[candidates].tolist(),
        line_offsets.tolist(),
        lines.take(candidates).to_pylist(),
    )


def _redact_text(text: str, secrets: list[tuple]) -> str:
    """Replace secret values with `REDACTED`, merging overlapping or adjacent spans."""
    segments, last_end = [], 0
    for start, end in sorted(
        (value_start, end) for _, _, end, value_start, _ in secrets
    ):
        if start > last_end or not segments:
            segments.append(text[last_end:start])
        last_end = max(last_end, end)
    return REDACTED.join([*segments, text[last_end:]])


def _find_secret_spans(
    text: str, estimator: GuessCostEstimator, min_guess_cost: float
) -> list[tuple]:
    spans = [
        ("assign", *match.span(), match.start(1), estimator.cost(match[1]))
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[1]) >= _MIN_ASSIGNED_LENGTH
    ]
    for kind, pattern in _PATTERNS_BY_KIND.items():
        spans += [
            (kind, *match.span(), match.start(), None)
            for match in pattern.finditer(text)
        ]
    matched_value_spans = {(value_start, end) for _, _, end, value_start, _ in spans}
    for start, end in set(_find_context_value_spans(text)) - matched_value_spans:
        value = text[start:end]
        if (
            not _REFERENCE_PATTERN.match(value)
            and (cost := estimator.cost(value)) >= min_guess_cost
        ):
            spans.append(("password", start, end, start, cost))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _find_context_value_spans(text: str) -> Iterator[tuple[int, int]]:
    for pattern in _CONTEXT_PATTERNS:
        yield from (match.span(match.lastindex) for match in pattern.finditer(text))
    for match in _PROSE_PATTERN.finditer(text):
        if _DIGIT_OR_SYMBOL_PATTERN.search(match[match.lastindex]):
            yield match.span(match.lastindex)
