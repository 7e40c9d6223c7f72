"""Detect and redact credentials in text.

Three fixed formats are always reported. Any other value in a credential context is scored by
:mod:`vouchercast.llm.guess_cost`, using the most frequent words in the corpus as the dictionary. A
value that is hard to guess is a secret; ``password: required`` or ``pwd=xxxxxx`` is not.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from vouchercast.llm.arrays import KeyGroups, lengths_to_row_indices
from vouchercast.llm.guess_cost import (
    MAX_REPEAT_UNIT_LENGTH,
    MIN_WORD_LENGTH,
    GuessEstimator,
)
from vouchercast.llm.words import WordSpans, combine_hashes, iter_text_chunks

DICTIONARY_SIZE = 30_000
MAX_WORD_LENGTH = 64
REDACTION_PLACEHOLDER = "[SECRET]"
SECRET_KINDS = ("assign", "access", "hex", "credential")

_REGEX_FLAGS = re.ASCII | re.IGNORECASE
_ASSIGNMENT_PATTERN = r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
# Each rule is (kind, pattern that captures the secret, minimum secret length).
_FORMAT_RULES = (
    ("assign", re.compile(_ASSIGNMENT_PATTERN, _REGEX_FLAGS), 8),
    ("access", re.compile("(AKIA[A-Z0-9]+)"), 16),
    ("hex", re.compile("([0-9a-f]{32,})"), 32),
)
_NAME_PATTERN = "(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|secret)[_-]?key)"
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;)]))"""
_DIGIT_LOOKAHEAD = r"(?=[^\s\d]*+\d)"
# Matches credentials in config settings, command-line options, prose, HTTP headers and URLs.
_CONTEXT_PATTERN = re.compile(
    rf"""(?:{_NAME_PATTERN}["']?[ \t]*(?:=>|:=|[:=])[ \t]*|--{_NAME_PATTERN} +"""
    rf"|(?:{_NAME_PATTERN} is:?|\bbearer) +{_DIGIT_LOOKAHEAD}){_VALUE_PATTERN}"
    r"|://[^\s/:@]+:([^\s/@]+)@",
    _REGEX_FLAGS,
)
_PLACEHOLDER_PATTERN = re.compile(r"\$\{?\w+\}?|\{\{.*|<.*|\[\w+\]|%\w+%")
# Cheap prefilter that matches every text the detection patterns above can match.
_PREFILTER_PATTERN = (
    r"(?i:pass|pwd|secret|token|credential|key|bearer)|AKIA|://[^\s/@]+@|[0-9a-f]{32}"
)
_SECRET_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "log10_guesses": pa.float64(),
        "patterns": pa.list_(pa.string()),
        "match_start": pa.int32(),
    }
)

# (kind, secret start, secret end, start of the full match)
Span = tuple[str, int, int, int]


def find_common_words(
    docs: DataFrame,
    limit: int = DICTIONARY_SIZE,
    max_word_length: int = MAX_WORD_LENGTH,
) -> list[str]:
    """Return the most frequent words of three to ``max_word_length`` letters, lowercased.

    A word must occur at least ten times. If a text uses a word as a credential value, none of its
    occurrences in that text are counted, so frequently leaked passwords stay out of the dictionary.
    Duplicate rows are each counted, null texts are ignored, and empty input returns an empty list.
    """

    def hash_with_row_index(words: WordSpans, hashes: np.ndarray) -> np.ndarray:
        return combine_hashes(
            hashes, lengths_to_row_indices(words.counts).astype(np.uint64)
        )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, 8 << 20):
            words, values = map(
                WordSpans.normalised,
                (chunk["text"], _extract_credential_values(chunk["text"])),
            )
            hashes = words.hashes()
            credential_keys = pa.array(hash_with_row_index(values, values.hashes()))
            keep_mask = ~np.asarray(
                pc.is_in(hash_with_row_index(words, hashes), credential_keys)
            )
            groups = KeyGroups(hashes[keep_mask])
            unique_words = words.strings(np.flatnonzero(keep_mask)[groups.examples])
            lengths = np.asarray(pc.utf8_length(unique_words))
            has_valid_length = (lengths >= MIN_WORD_LENGTH) & (
                lengths <= max_word_length
            )
            word_counts = pa.record_batch({"word": unique_words, "n": groups.sizes})
            yield word_counts.filter(
                pc.and_(has_valid_length, pc.utf8_is_alpha(unique_words))
            )

    partial_counts = docs.select("text").mapInArrow(count_words, "word string, n long")
    totals = partial_counts.groupBy("word").agg(F.sum("n").alias("n")).where("n >= 10")
    return (
        totals.orderBy(F.desc("n"), "word").limit(limit).toArrow()["word"].to_pylist()
    )


@dataclass(frozen=True)
class SecretScanner:
    """A secret detector configured with :class:`GuessEstimator` settings and a minimum guess cost.

    After ``bearer``, or in prose like ``the token is``, a candidate value must contain a digit.
    """

    words: Sequence[str] = ()
    min_log10_guesses: float = 6.0
    longest_unit: int = MAX_REPEAT_UNIT_LENGTH

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add or replace a ``secrets`` column with the result of :meth:`find` for each row.

        Null and empty texts get an empty list. Texts and values are scanned and scored without
        truncation. Duplicate rows are preserved, and empty input gives empty output.
        """

        def find_secrets(texts: pa.Array) -> pa.Array:
            results = [[]] * len(texts)
            for index in _find_candidate_indices(texts):
                results[index] = self.find(texts[index].as_py())
            return pa.array(results, pa.list_(_SECRET_TYPE))

        return_type = from_arrow_type(pa.list_(_SECRET_TYPE))
        return docs.withColumn(
            "secrets", F.arrow_udf(find_secrets, return_type)("text")
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace secrets in ``text`` with ``REDACTION_PLACEHOLDER``, merging overlapping spans.

        All rows, including duplicates, and all other columns are preserved. Null texts, empty texts
        and empty tables are unchanged. Texts are scanned without truncation, but scoring of a long
        value stops as soon as it is known to be a secret.
        """

        def redact_texts(texts: pa.Array) -> pa.Array:
            redacted = [None] * len(texts)
            for index in _find_candidate_indices(texts):
                text = texts[index].as_py()
                redacted[index] = _redact_spans(text, self._spans(text))
            return pa.array(redacted, pa.string())

        return docs.withColumn(
            "text", F.coalesce(F.arrow_udf(redact_texts, "string")("text"), "text")
        )

    def find(self, text: str) -> list[dict]:
        """Return the secrets in a text, sorted by ``start``.

        Offsets are in code points, with ``end`` exclusive. Ties are ordered by kind: ``assign``,
        ``access``, ``hex``, then ``credential`` (detected by guess cost). ``log10_guesses`` and
        ``patterns`` are set only for ``assign`` and ``credential``. ``match_start`` is the keyword
        offset for an assignment and equals ``start`` otherwise.
        """
        secrets = []
        for kind, start, end, match_start in self._spans(text):
            needs_estimate = kind in ("assign", "credential")
            estimate = (
                self._guesser.cheapest(text[start:end])
                if needs_estimate
                else (None, None)
            )
            fields = kind, start, end, *estimate, match_start
            secrets.append(dict(zip(_SECRET_TYPE.names, fields, strict=True)))
        return secrets

    def _spans(self, text: str) -> list[Span]:
        spans = list(_find_format_spans(text))
        threshold = self.min_log10_guesses
        covered = np.zeros(len(text), bool)
        for _, start, end, _ in spans:
            covered[start:end] = True
        for kind, start, end, match_start in _find_context_spans(text):
            if not covered[start:end].all() and not _PLACEHOLDER_PATTERN.fullmatch(
                text, start, end
            ):
                if (
                    self._guesser.cheapest(text[start:end], enough=threshold)[0]
                    >= threshold
                ):
                    spans.append((kind, start, end, match_start))
        return sorted(spans, key=itemgetter(1))

    @cached_property
    def _guesser(self) -> GuessEstimator:
        return GuessEstimator(self.words, self.longest_unit)


def _find_format_spans(text: str) -> Iterator[Span]:
    for kind, pattern, min_length in _FORMAT_RULES:
        matches = (
            match for match in pattern.finditer(text) if len(match[1]) >= min_length
        )
        yield from ((kind, *match.span(1), match.start()) for match in matches)


def _find_context_spans(text: str) -> Iterator[Span]:
    value_spans = (
        match.span(match.lastindex) for match in _CONTEXT_PATTERN.finditer(text)
    )
    return (("credential", start, end, start) for start, end in value_spans)


def _find_candidate_indices(texts: pa.Array) -> list[int]:
    return pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist()


def _extract_credential_values(texts: pa.Array) -> pa.Array:
    """Return the candidate credential values in each text, joined by spaces."""
    values = [""] * len(texts)
    for index in _find_candidate_indices(texts):
        text = texts[index].as_py()
        spans = *_find_format_spans(text), *_find_context_spans(text)
        values[index] = " ".join(text[start:end] for _, start, end, _ in spans)
    return pa.array(values, pa.string())


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for _, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], REDACTION_PLACEHOLDER]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
