"""Compile multiple regular expressions into one minimal deterministic finite automaton (DFA) over bytes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_
from re import _compiler, _parser
from typing import NamedTuple

import numpy as np

from entloom.llm.ragged import Ragged

MAX_PATTERNS = 63
_LANE_BYTES = 256


@dataclass(frozen=True)
class Automaton:
    """A DFA with transition table ``moves[state, classes[byte]]`` and per-state pattern bitmasks in ``accepts``.

    No byte maps to the last equivalence class. It resets the DFA to ``start`` and serves as a text separator.
    """

    classes: np.ndarray
    moves: np.ndarray
    accepts: np.ndarray
    start: int

    @classmethod
    def compile(
        cls,
        patterns: Sequence[str],
        search_backwards: bool = False,
        max_states: int = 50_000,
    ) -> Automaton:
        """Compile Python regexes. Anchors, lookaround, backreferences and lazy quantifiers are not supported.

        The DFA accepts at the end of each match that starts at the first byte. With ``search_backwards``
        it expects the text in reverse order and accepts at the start of any match.
        """
        if len(patterns) > MAX_PATTERNS:
            raise ValueError(f"One automaton holds at most {MAX_PATTERNS} patterns.")
        nfa = _GlushkovNfa(search_backwards)
        final_masks = [nfa.add(pattern) for pattern in patterns]
        class_masks = list(dict.fromkeys(nfa.readers))
        restart_mask = 1 if search_backwards else 0

        subsets, state_ids, transitions = [1], {1: 0}, []
        for subset in subsets:
            reachable = reduce(
                or_, (nfa.follow[position] for position in _iter_set_bits(subset)), 0
            )
            targets = [reachable & mask | restart_mask for mask in class_masks]
            for target in targets:
                if state_ids.setdefault(target, len(subsets)) == len(subsets):
                    subsets.append(target)
            if len(subsets) > max_states:
                raise ValueError(
                    f"The patterns need over {max_states} states; use fewer counted repeats."
                )
            transitions.append([*map(state_ids.get, targets), 0])
        accepts = [
            sum(1 << index for index, mask in enumerate(final_masks) if subset & mask)
            for subset in subsets
        ]
        classes = np.array([class_masks.index(mask) for mask in nfa.readers], np.uint16)
        return cls(
            classes, np.array(transitions, np.int32), np.array(accepts, np.int64), 0
        )._minimal()

    def _minimal(self) -> Automaton:
        """Minimize the DFA with Moore's algorithm: split groups of states until each holds only equivalent states."""
        groups, num_groups = self.accepts, 0
        while True:
            signatures = np.column_stack([groups, groups[self.moves]])
            keys = signatures.view(f"V{signatures[0].nbytes}").ravel()
            _, representatives, groups = np.unique(
                keys, return_index=True, return_inverse=True
            )
            if len(representatives) == num_groups:
                transitions = groups[self.moves[representatives]].astype(np.int32)
                return Automaton(
                    self.classes,
                    transitions,
                    self.accepts[representatives],
                    int(groups[0]),
                )
            num_groups = len(representatives)

    @cached_property
    def _as_lists(self) -> tuple[list, list, list, list]:
        is_dead = (self.moves[:, :-1] == np.arange(len(self.moves))[:, None]).all(
            axis=1
        ) & (self.accepts == 0)
        return (
            self.classes.tolist(),
            self.moves.tolist(),
            self.accepts.tolist(),
            is_dead.tolist(),
        )

    def scan(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Scan all texts in one pass. Return the buffer offsets where patterns are accepted, and their bitmasks.

        The bytes are split into lanes that run in lockstep, each speculatively from the start state. Each lane's
        leading states are then recomputed from the previous lane until they converge with the speculated states.
        """
        num_classes = self.moves.shape[1]
        symbols = np.insert(
            self.classes.take(texts.values), texts.offsets[:-1], num_classes - 1
        )
        symbols = np.pad(
            symbols,
            (0, _LANE_BYTES - len(symbols) % _LANE_BYTES),
            constant_values=num_classes - 1,
        )
        columns = symbols.reshape(-1, _LANE_BYTES).T.astype(np.int32, order="C")
        lane_states = np.int32(self.start)
        for column in columns:
            lane_states = column[:] = self.moves.take(
                lane_states * num_classes + column
            )
        states = columns.T.ravel()

        transitions = self._as_lists[1]
        state_view = memoryview(states)
        symbol_view = memoryview(symbols)
        pos = 0
        for lane_start in range(_LANE_BYTES, len(states), _LANE_BYTES):
            pos = max(pos, lane_start)
            while (
                state := transitions[state_view[pos - 1]][symbol_view[pos]]
            ) != state_view[pos]:
                state_view[pos] = state
                pos += 1

        match_positions = np.flatnonzero((self.accepts != 0).take(states))
        separators = texts.offsets[:-1] + np.arange(len(texts))
        return (
            match_positions - np.searchsorted(separators, match_positions),
            self.accepts[states[match_positions]],
        )

    def longest_match(self, content: memoryview) -> int:
        """Return the length of the longest accepted prefix of ``content``, or 0 if there is none."""
        classes, transitions, accepts, is_dead = self._as_lists
        state, match_length = self.start, 0
        for length, byte in enumerate(content, 1):
            state = transitions[state][classes[byte]]
            if accepts[state]:
                match_length = length
            elif is_dead[state]:
                break
        return match_length


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield (mask & -mask).bit_length() - 1
        mask &= mask - 1


class _Fragment(NamedTuple):
    """An NFA fragment, with bitmasks of the positions that can match a subpattern's ``first`` and ``last`` byte."""

    first: int = 0
    last: int = 0
    may_be_empty: bool = True


class _GlushkovNfa:
    """A Glushkov NFA: position 0 is the start state, and every other position consumes one byte."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.follow = [0]
        self.readers = [0] * 256

    def add(self, pattern: str) -> int:
        """Add a pattern and return the bitmask of its accepting positions."""
        parsed = _parser.parse(pattern.encode())
        fragment = self._sequence(parsed, parsed.state.flags)
        if fragment.may_be_empty:
            raise ValueError(f"{pattern!r} matches the empty text.")
        self.follow[0] |= fragment.first
        return fragment.last

    def _sequence(self, nodes: Sequence, flags: int) -> _Fragment:
        fragments = [self._item(node, flags) for node in nodes]
        return reduce(
            self._then,
            reversed(fragments) if self.backwards else fragments,
            _Fragment(),
        )

    def _then(self, head: _Fragment, tail: _Fragment) -> _Fragment:
        for position in _iter_set_bits(head.last):
            self.follow[position] |= tail.first
        return _Fragment(
            head.first | (tail.first if head.may_be_empty else 0),
            tail.last | (head.last if tail.may_be_empty else 0),
            head.may_be_empty and tail.may_be_empty,
        )

    def _item(self, node: tuple, flags: int) -> _Fragment:
        match node:
            case (_parser.LITERAL | _parser.NOT_LITERAL | _parser.IN | _parser.ANY), _:
                position_bit = 1 << len(self.follow)
                self.follow.append(0)
                byte_regex = _compiler.compile(
                    _parser.SubPattern(_parser.State(), [node]), flags
                )
                for byte_match in byte_regex.finditer(bytes(range(256))):
                    self.readers[byte_match.start()] |= position_bit
                return _Fragment(position_bit, position_bit, False)
            case _parser.SUBPATTERN, (_, add_flags, del_flags, body):
                return self._sequence(body, (flags | add_flags) & ~del_flags)
            case _parser.BRANCH, (_, branches):
                fragments = [self._sequence(branch, flags) for branch in branches]
                return _Fragment(
                    *(reduce(or_, values) for values in zip(*fragments, strict=True))
                )
            case _parser.MAX_REPEAT, (min_count, max_count, body):
                is_unbounded = max_count == _parser.MAXREPEAT
                copies = [
                    self._sequence(body, flags)
                    for _ in range(max(min_count, 1) if is_unbounded else max_count)
                ]
                if is_unbounded:
                    self._then(copies[-1], copies[-1])
                optional = [
                    copy._replace(may_be_empty=True) for copy in copies[min_count:]
                ]
                return reduce(self._then, [*copies[:min_count], *optional], _Fragment())
        raise ValueError(f"A finite automaton cannot be built from {node[0]}.")
