"""Detect and redact credentials, with all rules compiled into one deterministic automaton (DFA)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablevet.functions.fields import resolve_field
from tablevet.functions.sql import quote_identifier, quote_identifiers
from tablevet.llm.arrays import strings_to_buffers
from tablevet.llm.automaton import (
    SEPARATOR,
    Automaton,
    compile_matcher,
    compile_start_finder,
)
from tablevet.llm.batches import Columns, derive_columns


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret. Its matches are leftmost-longest and non-overlapping.

    Attributes:
        secret: regex for the secret itself.
        lead: regex for the required prefix, such as ``password=``.
        min_length: minimum secret length in bytes. Shorter matches are dropped but still consume
            their input.
    """

    kind: str
    secret: str
    lead: str = ""
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus the published formats of PEM keys, service tokens, JSON web tokens, HTTP
# bearer tokens and passwords in URLs.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(-----END [A-Z ]+-----)?",
    ),
    SecretRule(
        "service_token",
        r"(gh[opsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[\w-]+",
        min_length=24,
    ),
    SecretRule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_length=30),
    SecretRule("bearer", r"[\w+/.=~-]+", lead=r"Bearer\x20+", min_length=20),
    SecretRule("url_password", r"[^\s/@:]+@", lead=r"://[\w.%-]+:", min_length=4),
)

_SPANS_SCHEMA = "spans ARRAY<STRUCT<kind: STRING, start: BIGINT, secret_start: BIGINT, end: BIGINT>>"


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, text_column: str = "text"
) -> DataFrame:
    """Scan each row's full text and replace the text column with the ``spans`` of its secrets.

    A span is ``kind, start, secret_start, end``: the full match (end exclusive) and where the
    secret begins, as code point offsets. Spans are ordered by start and then by rule, and spans of
    different kinds may overlap. A null or empty text has no spans. Rows are scanned independently,
    including duplicates. Other columns pass through, and an existing ``spans`` column is replaced.
    """
    return derive_columns(docs, text_column, compile_rules(rules).spans, _SPANS_SCHEMA)


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    text_column: str = "text",
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret with ``mask``, preserving all rows and columns.

    Overlapping secrets share one mask. Prefixes, nulls and texts without secrets are unchanged.
    """
    scanner = compile_rules(rules)
    column_name = resolve_field(docs, text_column).name
    redacted_df = derive_columns(
        docs,
        column_name,
        lambda texts: scanner.redacted(texts, mask.encode()),
        f"{quote_identifier(column_name)} STRING",
    )
    return redacted_df.select(*quote_identifiers(docs.columns))


class _Match(NamedTuple):
    """A rule match, with positions as byte offsets into the row's text."""

    start: int
    rule: int
    secret_start: int
    end: int


@dataclass(frozen=True)
class SecretScanner:
    """Scanner that finds all match starts in one pass, then rescans only from those offsets."""

    rules: Sequence[SecretRule]
    starts: Automaton
    wholes: Sequence[Automaton]
    leads: Sequence[Automaton]

    def spans(self, texts: pa.Array) -> Columns:
        spans = [[] for _ in range(len(texts))]
        for row, matches in self._matches_by_row(texts).items():
            data = np.frombuffer(texts[row].as_buffer(), np.uint8)
            continuation_bytes = np.flatnonzero(data >> 6 == 0b10)
            offsets = np.array(
                [(match.start, match.secret_start, match.end) for match in matches]
            )
            offsets -= np.searchsorted(continuation_bytes, offsets)
            for match, span in zip(matches, offsets.tolist(), strict=True):
                spans[row].append((self.rules[match.rule].kind, *span))
        return [spans]

    def redacted(self, texts: pa.Array, mask: bytes) -> Columns:
        values = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
        for row, matches in self._matches_by_row(texts).items():
            parts, cursor = [], 0
            for start, end in sorted(
                (match.secret_start, match.end) for match in matches
            ):
                if start >= cursor:
                    parts += [values[row][cursor:start], mask]
                cursor = max(cursor, end)
            values[row] = b"".join([*parts, values[row][cursor:]])
        return [pa.array(values, pa.binary()).view(pa.string())]

    def _matches_by_row(self, texts: pa.Array) -> dict[int, list[_Match]]:
        data, offsets = strings_to_buffers(texts)
        data = np.insert(data, offsets[1:], SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        states = self.starts.states_after(data[::-1])
        hits = np.flatnonzero((self.starts.accepts != 0).take(states))[::-1]
        starts = len(data) - 1 - hits
        rule_bits = self.starts.accepts[states[hits]]

        row_matches = {}
        for rule_index in range(len(self.rules)):
            for span in self._places(
                rule_index, data, starts[rule_bits & np.uint64(1 << rule_index) != 0]
            ):
                row = int(np.searchsorted(offsets, span[0], "right")) - 1
                start, secret_start, end = (
                    position - int(offsets[row]) for position in span
                )
                row_matches.setdefault(row, []).append(
                    _Match(start, rule_index, secret_start, end)
                )
        return {row: sorted(matches) for row, matches in row_matches.items()}

    def _places(
        self, rule_index: int, data: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        while len(starts):
            start = int(starts[0])
            end = start + self.wholes[rule_index].longest_match(data[start:])
            secret_start = start + self.leads[rule_index].longest_match(data[start:end])
            if end - secret_start >= self.rules[rule_index].min_length:
                yield start, secret_start, end
            starts = starts[np.searchsorted(starts, end) :]


def compile_rules(rules: Sequence[SecretRule]) -> SecretScanner:
    """Compile rules into a DFA-based scanner. Raise ``ValueError`` for unsupported patterns."""
    patterns = [f"(?:{rule.lead})(?:{rule.secret})" for rule in rules]
    start_finder = compile_start_finder(patterns)
    if start_finder.accepts[start_finder.start]:
        raise ValueError("a rule must not match the empty text")
    prefix_matchers = [compile_matcher(rule.lead) for rule in rules]
    return SecretScanner(
        tuple(rules),
        start_finder,
        [compile_matcher(pattern) for pattern in patterns],
        prefix_matchers,
    )
