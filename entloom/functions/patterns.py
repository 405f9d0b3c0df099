"""Rule-based entity recognition as a single column expression."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    flatten,
    length,
    lit,
    regexp_extract_all,
    struct,
    transform,
    when,
    zip_with,
)

from entloom.functions.arrays import let, prefix_sums
from entloom.functions.spans import SPANS_TYPE

_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"

NUMBER_PATTERN = r"[0-9]++(?:,[0-9]{3})*+(?:\.[0-9]{2})?"

PAYMENT_RULES = {
    "MONEY": f"[$€]{NUMBER_PATTERN}",
    "DATE": f"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|(?=[A-Z])(?:{_MONTHS}) [0-9]{{1,2}}",
}


class GuardedRule(NamedTuple):
    """A rule that is tried only where the lookbehind ``guard`` matches, or directly after one of its own matches."""

    pattern: str
    guard: str


CONTACT_RULES = {
    # If the email pattern fails at the start of a word, it fails at every position in it, so try it once per word.
    # Only a phone number match can end mid-word without the email pattern having been tried there.
    "EMAIL": GuardedRule(
        r"[A-Za-z0-9._]++@[A-Za-z0-9]++(?:\.[A-Za-z0-9]++)++",
        "(?<![A-Za-z0-9._])|(?<=-[0-9]{4})",
    ),
    "IP": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
    "PHONE": r"[0-9]{3}-[0-9]{4}",
}

Rules = Mapping[str, str | GuardedRule]


def find_spans(text: Column, rules: Rules) -> Column:
    """Return the non-overlapping spans matched by ``rules`` (label to Java regex), from left to right.

    If several rules match at the same position, the first takes precedence. A rule must not match the empty
    string, and must still match each of its matches in isolation, because that is how labels are assigned.

    Offsets are prefix sums of the segment lengths between consecutive match ends, because ``regexp_instr``
    counts UTF-16 code units and gives wrong offsets after an emoji.
    """
    patterns = {
        label: rule if isinstance(rule, str) else rule.pattern
        for label, rule in rules.items()
    }
    run_patterns = [
        rule if isinstance(rule, str) else f"(?:{rule.guard})(?:{rule.pattern})++"
        for rule in rules.values()
    ]
    match_regex, run_regex = (
        "|".join(f"(?:{rule})" for rule in choices)
        for choices in (patterns.values(), run_patterns)
    )

    def build_span(match: Column, end: Column) -> Column:
        label = coalesce(
            *[
                when(match.rlike(rf"\A(?:{rule})\z"), name)
                for name, rule in patterns.items()
            ]
        )
        start = end - length(match)
        return struct(
            label.alias("label"),
            match.alias("text"),
            start.alias("start_char"),
            end.alias("end_char"),
        )

    def split_run(run: Column, end: Column) -> Column:
        def locate_matches(run_info: Column) -> Column:
            ends = transform(
                _end_offsets(run_info["matches"]),
                lambda offset: run_info["start"] + offset,
            )
            return zip_with(run_info["matches"], ends, build_span)

        matches = regexp_extract_all(run, lit(match_regex), 0)
        return let(
            struct(matches.alias("matches"), (end - length(run)).alias("start")),
            locate_matches,
        )

    def runs_to_spans(runs: Column) -> Column:
        ends = _end_offsets(
            regexp_extract_all(text, lit(rf"\G(?s:.*?)(?:{run_regex})"), 0)
        )
        is_guarded = run_regex != match_regex
        spans = (
            flatten(zip_with(runs, ends, split_run))
            if is_guarded
            else zip_with(runs, ends, build_span)
        )
        return when(array_size(runs) > 0, spans).otherwise(array().cast(SPANS_TYPE))

    return let(regexp_extract_all(text, lit(run_regex), 0), runs_to_spans)


def _end_offsets(segments: Column) -> Column:
    return prefix_sums(transform(segments, lambda segment: length(segment)))
