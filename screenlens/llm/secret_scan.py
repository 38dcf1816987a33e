"""Detect and redact credentials. All rules share one automaton, so each text is scanned once for any number of rules."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from screenlens.llm.automaton import (
    TEXT_SEPARATOR,
    compile_anchored,
    compile_start_finder,
)
from screenlens.llm.corpus import map_texts, select_texts
from screenlens.llm.ragged import get_binary_buffers

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that matches the prefix ``lead`` followed by a ``value`` of at least ``min_length`` bytes.

    The optional suffix ``tail`` is included in the secret. It does not affect where a match starts, so it can be
    complex without enlarging the combined automaton.

    Patterns are Python regular expressions over bytes, without anchors, lookarounds, backreferences or lazy
    quantifiers. Both the prefix and the full pattern use longest-match semantics.
    """

    kind: str
    value: str
    lead: str = ""
    min_length: int = 1
    tail: str = ""


_SECRET_ASSIGNMENT_PREFIX = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *"""
)
_SECRET_VALUE_CHARS = "A-Za-z0-9+/_.=-"

# Match a complete key through its END line, in any layout. Match a truncated key through its headers and base64 data.
_COMPLETE_PEM_BODY = r"(-{0,4}[^-])*-----END [A-Z ]+-----"
_TRUNCATED_PEM_BODY = r"((\r|\n|\\r|\\n)[ \t]*([A-Za-z-]+: [A-Za-z0-9,-]+|[A-Za-z0-9+/=]*)| ?[A-Za-z0-9+/=]{16,})*"

# In order: three generic patterns; assigned values containing special characters, matched up to the next whitespace or
# closing quote; and the published formats of common keys and tokens.
SECRET_RULES = (
    SecretRule(
        "assign",
        f"[{_SECRET_VALUE_CHARS}]+",
        _SECRET_ASSIGNMENT_PREFIX + """["']?""",
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule(
        "assign_whole",
        rf"""[{_SECRET_VALUE_CHARS}]*([^\s"',;{_SECRET_VALUE_CHARS}]|[,;][^\s"'])""",
        _SECRET_ASSIGNMENT_PREFIX,
        6,
        r"""[^\s"']*""",
    ),
    SecretRule(
        "assign_whole",
        rf'"[{_SECRET_VALUE_CHARS}]*[^\n"{_SECRET_VALUE_CHARS}]',
        _SECRET_ASSIGNMENT_PREFIX,
        8,
        r'[^\n"]*"|[^\s"]*',
    ),
    SecretRule(
        "assign_whole",
        rf"'[{_SECRET_VALUE_CHARS}]*[^\n'{_SECRET_VALUE_CHARS}]",
        _SECRET_ASSIGNMENT_PREFIX,
        8,
        r"[^\n']*'|[^\s']*",
    ),
    SecretRule("github", r"(gh[pousr]|github_pat)_[A-Za-z0-9_]+", min_length=40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", min_length=39),
    SecretRule("stripe", r"[sr]k_live_[A-Za-z0-9]+", min_length=28),
    SecretRule(
        "jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", min_length=30
    ),
    SecretRule("bearer", r"[A-Za-z0-9+/_.=~-]+", r"Bearer +", 24),
    SecretRule("url_login", r"://[A-Za-z0-9_.%-]+:[A-Za-z0-9_.%!$&*+=~-]+@"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY( BLOCK)?-----",
        tail=f"{_COMPLETE_PEM_BODY}|{_TRUNCATED_PEM_BODY}",
    ),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = SECRET_RULES
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets`` (``kind``, ``start``, ``end``), sorted by start, then rule order.

    Offsets are zero-based, in code points, with an exclusive end. Each rule finds its leftmost non-overlapping
    matches and then drops those that are too short. Matches from different rules may overlap.

    Null or empty texts have no secrets, and long texts are not truncated. Duplicate rows and null ids are scanned
    normally, and empty input returns an empty result. Only ``doc_id`` and ``text`` are read. No shuffle is required.
    """
    scanner = _get_scanner(tuple(rules))
    schema = (
        "doc_id BIGINT, secrets ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
    )
    return map_texts(
        select_texts(docs),
        lambda batch: [batch["doc_id"], scanner.scan(batch["text"])],
        schema,
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = SECRET_RULES,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, preserving all rows and columns.

    Overlapping secrets are merged into one mask. The ``n_chars`` column, if present, is recomputed for redacted
    rows. All other rows, including those with null text, pass through unchanged.
    """
    scanner = _get_scanner(tuple(rules))
    safe_names = [
        name if name in ("text", "n_chars") else f"_{index}"
        for index, name in enumerate(docs.columns)
    ]
    sanitized_df = docs.toDF(*safe_names).withColumn(
        "text", make_valid_utf8(col("text").cast("string"))
    )

    def redact_batch(batch: pa.RecordBatch) -> list:
        spans_by_row = scanner.scan(batch["text"].fill_null(""))
        has_secrets = pa.array([bool(spans) for spans in spans_by_row])
        texts = [
            _mask_spans(batch["text"][row].as_py(), spans, mask)
            for row, spans in enumerate(spans_by_row)
            if spans
        ]
        updates = (
            {"text": texts, "n_chars": [len(text) for text in texts]} if texts else {}
        )
        return [
            (
                pc.replace_with_mask(
                    column, has_secrets, pa.array(updates[name]).cast(column.type)
                )
                if name in updates
                else column
            )
            for name, column in zip(batch.schema.names, batch.columns)
        ]

    return map_texts(sanitized_df, redact_batch, sanitized_df.schema).toDF(
        *docs.columns
    )


class SecretScanner:
    """Scans texts for secrets using compiled rules.

    The combined automaton finds match start offsets in a single reverse pass over the bytes. Only matched bytes are
    rescanned, by the matching rule's automaton, to find the end offset.
    """

    def __init__(self, rules: Sequence[SecretRule]):
        patterns = [f"(?:{rule.lead})(?:{rule.value})" for rule in rules]
        self._rules = rules
        self._start_finder = compile_start_finder(patterns)
        self._wholes = [
            compile_anchored(f"{pattern}(?:{rule.tail})?")
            for pattern, rule in zip(patterns, rules)
        ]
        self._leads = [compile_anchored(rule.lead) for rule in rules]

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        """Return the spans of the secrets in each text."""
        data, offsets = get_binary_buffers(texts)
        data, offsets = np.insert(
            data, offsets[1:], TEXT_SEPARATOR
        ), offsets + np.arange(len(offsets))
        starts, rule_ids, ends = (
            np.array(sorted(self._matches(data)), np.int64).reshape(-1, 3).T
        )
        rows = np.searchsorted(offsets, starts, side="right") - 1

        continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
        text_starts, starts, ends = (
            pos - np.searchsorted(continuation_offsets, pos)
            for pos in (offsets[rows], starts, ends)
        )
        spans_by_row = [[] for _ in range(len(texts))]
        for row, rule_id, start, end in zip(
            rows,
            rule_ids,
            (starts - text_starts).tolist(),
            (ends - text_starts).tolist(),
        ):
            spans_by_row[row].append((self._rules[rule_id].kind, start, end))
        return spans_by_row

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield the start byte offset, rule index and end byte offset of each match."""
        states = self._start_finder.states_along(data[::-1])[::-1]
        candidate_starts = np.flatnonzero((self._start_finder.accepts != 0)[states])
        rule_masks = self._start_finder.accepts[states[candidate_starts]]
        text = data.tobytes()
        for rule_id, rule in enumerate(self._rules):
            end = 0
            for start in candidate_starts[
                rule_masks & np.uint64(1 << rule_id) != 0
            ].tolist():
                if start >= end:
                    end = self._wholes[rule_id].longest_match(text, start)
                    if (
                        end - self._leads[rule_id].longest_match(text, start)
                        >= rule.min_length
                    ):
                        yield start, rule_id, end


_get_scanner = lru_cache(maxsize=4)(SecretScanner)


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
