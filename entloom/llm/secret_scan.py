"""Credential detection in text, with all rules compiled into one deterministic finite automaton (DFA)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from entloom.llm.automaton import Automaton
from entloom.llm.ragged import Ragged, arrow_lists, arrow_struct
from entloom.llm.texts import character_offsets, map_texts


class SecretRule(NamedTuple):
    """A rule for one ``kind`` of secret: a ``value`` regex and a ``context`` regex that must directly precede it.

    A match whose value is shorter than ``min_bytes`` is discarded, but no other match of the rule can start inside it.
    """

    kind: str
    value: str
    min_bytes: int = 1
    context: str = ""


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        8,
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", 16),
    SecretRule("hex", "[0-9a-f]{32,}"),
)

# Formats identified by a documented prefix or delimiters.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[\s\\A-Za-z0-9+/=]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", 30),
    SecretRule("github_token", "gh[opsru]_[A-Za-z0-9]+", 40),
    SecretRule("slack_token", "xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("stripe_key", "[rs]k_live_[A-Za-z0-9]+", 24),
    SecretRule("bearer", "[A-Za-z0-9._~+/=-]+", 20, "Bearer +"),
)

RULES = (*BASE_RULES, *FORMAT_RULES)


def find_secret_spans(
    text: Column | str, rules: Sequence[SecretRule] = RULES
) -> Column:
    """Return the secrets in the full text as an array of ``kind``, ``start``, ``value_start`` and ``end`` structs.

    Offsets are in code points, and ``end`` is exclusive. Each rule yields non-overlapping, leftmost-longest
    matches; matches of different rules may overlap. Spans are sorted by start, then by rule order.

    A single reverse scan with the combined automaton finds the match starts of all rules. Only the matches
    are rescanned, to find their ends. No shuffle is needed, and the scan time is independent of the number
    of rules.

    Null and empty texts have no spans. The result is a column expression, so duplicate rows get the same
    spans and other columns are unaffected.
    """
    span_schema = (
        "struct<kind: string, start: bigint, value_start: bigint, end: bigint>"
    )
    return map_texts(text, _get_scanner(tuple(rules)).spans, f"array<{span_schema}>")


class SecretScanner:
    """Compiled rules for scanning blocks of texts on executors."""

    def __init__(self, rules: Sequence[SecretRule]):
        patterns = [f"(?:{rule.context})(?:{rule.value})" for rule in rules]
        self.rules = rules
        self.finder = Automaton.compile(patterns, search_backwards=True)
        self.wholes = [Automaton.compile([pattern]) for pattern in patterns]
        self.contexts = [
            Automaton.compile([rule.context] if rule.context else []) for rule in rules
        ]

    def spans(self, texts: Ragged) -> pa.ListArray:
        matches = np.array(list(self._matches(texts)), np.int64).reshape(-1, 5).T
        rows, rule_ids = matches[:2]
        start, value_start, end = character_offsets(texts, rows, matches[2:])
        kind = pa.array([rule.kind for rule in self.rules], pa.string()).take(rule_ids)
        spans = arrow_struct(kind=kind, start=start, value_start=value_start, end=end)
        return arrow_lists(np.searchsorted(rows, np.arange(len(texts) + 1)), spans)

    def _matches(self, texts: Ragged) -> Iterator[tuple[int, int, int, int, int]]:
        total_bytes = len(texts.values)
        positions, accept_masks = self.finder.scan(
            Ragged(texts.values[::-1], total_bytes - texts.offsets[::-1])
        )
        hits, rule_ids = np.nonzero(
            accept_masks[::-1, None] >> np.arange(len(self.rules)) & 1
        )
        starts = total_bytes - 1 - positions[::-1][hits]
        rows = np.searchsorted(texts.offsets, starts, "right") - 1

        content = memoryview(texts.values)
        last_match_end = [0] * len(self.rules)
        for row, rule_id, start in zip(
            rows.tolist(), rule_ids.tolist(), starts.tolist(), strict=True
        ):
            if start >= last_match_end[rule_id]:
                end = last_match_end[rule_id] = start + self.wholes[
                    rule_id
                ].longest_match(content[start : texts.offsets[row + 1]])
                value_start = start + self.contexts[rule_id].longest_match(
                    content[start : end - 1]
                )
                if end - value_start >= self.rules[rule_id].min_bytes:
                    yield row, rule_id, start, value_start, end


_get_scanner = lru_cache(maxsize=4)(SecretScanner)
