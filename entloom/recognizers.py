"""Entity recognizers that run in Python workers. Each takes one text and returns its entity spans."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from pathlib import Path
from string import ascii_letters, digits
from typing import Any

import ahocorasick

# label, text, start_char, end_char
Span = tuple[str, str, int, int]

# A recognizer returns spans, or a spaCy-style document that exposes them as ``ents``.
Recognizer = Callable[[str], Any]

_WORD_CHARACTERS = frozenset(ascii_letters + digits)


def as_spans(result: Any) -> list[Span]:
    """Convert a recognizer's result to a list of span tuples."""
    if hasattr(result, "ents"):
        return [
            (entity.label_, entity.text, entity.start_char, entity.end_char)
            for entity in result.ents
        ]
    return [tuple(span) for span in result]


class WordList:
    """Finds leftmost-longest matches of literal terms that are not adjacent to an ASCII letter or digit.

    A term with several labels gets the one that sorts first. Entries missing a term or label are ignored.
    """

    def __init__(self, entries: Iterable[dict | None] | None):
        pairs = [
            (entry.get("term"), entry.get("label")) for entry in entries or () if entry
        ]
        valid_pairs = [
            (term, label) for term, label in pairs if term and label is not None
        ]
        self._automaton = ahocorasick.Automaton()
        for term, label in sorted(valid_pairs, reverse=True):
            self._automaton.add_word(term, (label, term))
        self._automaton.make_automaton()

    def __call__(self, text: str) -> list[Span]:
        if not len(self._automaton):
            return []
        # Matches are ordered by end offset, so a later match with the same start is always longer.
        longest_by_start: dict[int, Span] = {}
        for last_index, (label, term) in self._automaton.iter(text):
            start = last_index + 1 - len(term)
            end = last_index + 1
            if text[end : end + 1] not in _WORD_CHARACTERS and (
                start == 0 or text[start - 1] not in _WORD_CHARACTERS
            ):
                longest_by_start[start] = (label, term, start, end)

        spans: list[Span] = []
        for start in sorted(longest_by_start):
            if not spans or start >= spans[-1][3]:
                spans.append(longest_by_start[start])
        return spans


def load_spacy(name: str, model_dir: str | None = None) -> Recognizer:
    """Load a spaCy model from ``model_dir`` if given, else by package name. spaCy must be installed on the executors."""
    import spacy

    return spacy.load(Path(model_dir, name) if model_dir else name)
