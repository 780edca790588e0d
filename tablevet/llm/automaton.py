"""Compile regular expressions into a single minimal byte-level DFA.

Patterns must be ASCII and may use literals, character classes, groups, alternation, greedy
quantifiers and the ``i`` flag. A negated class or a dot also matches each byte of a non-ASCII
character.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can delimit concatenated texts.
SEPARATOR = 0xFF

_MAX_PATTERNS = 64
_LANE_LENGTH = 256
_TEXT_BYTES = frozenset(range(SEPARATOR))
_CATEGORIES = {
    syntax.CATEGORY_DIGIT: rb"\d",
    syntax.CATEGORY_NOT_DIGIT: rb"\D",
    syntax.CATEGORY_SPACE: rb"\s",
    syntax.CATEGORY_NOT_SPACE: rb"\S",
    syntax.CATEGORY_WORD: rb"\w",
    syntax.CATEGORY_NOT_WORD: rb"\W",
}


@dataclass(frozen=True)
class Automaton:
    """A table-driven deterministic finite automaton (DFA).

    Attributes:
        moves: transition table, indexed by state and byte.
        accepts: bitmask of the patterns accepted in each state.
        dead: the state from which no match is possible, or -1 if there is none.
    """

    moves: np.ndarray
    accepts: np.ndarray
    start: int
    dead: int

    def states_after(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that run speculatively, in lockstep, from the start state.
        Each lane is then rerun from its actual initial state until the two runs converge, usually
        within a few bytes.
        """
        padded = np.append(
            data, np.full(-len(data) % _LANE_LENGTH, SEPARATOR, np.uint8)
        )
        bytes_by_step = np.ascontiguousarray(padded.reshape(-1, _LANE_LENGTH).T)
        flat_transitions = self.moves.ravel()
        lane_states = np.empty(bytes_by_step.shape, np.int32)
        current = np.full(bytes_by_step.shape[1], self.start, np.int32)
        for step, column in enumerate(bytes_by_step):
            current = lane_states[step] = flat_transitions.take(current * 256 + column)

        result = np.ascontiguousarray(lane_states.T).ravel()
        states = memoryview(result)
        transitions = memoryview(self.moves)
        text = memoryview(padded)
        for lane_start in range(_LANE_LENGTH, len(data), _LANE_LENGTH):
            for pos in range(lane_start, len(data)):
                state = transitions[states[pos - 1], text[pos]]
                if state == states[pos]:
                    break
                states[pos] = state
        return result[: len(data)]

    def longest_match(self, data: np.ndarray) -> int:
        """Return the length of the longest matching prefix of ``data``, or 0 if none matches."""
        transitions = memoryview(self.moves)
        accepts = memoryview(self.accepts)
        state, longest = self.start, 0
        for length, byte in enumerate(memoryview(data), 1):
            state = transitions[state, byte]
            if state == self.dead:
                break
            if accepts[state]:
                longest = length
        return longest


def compile_matcher(pattern: str) -> Automaton:
    """Compile a DFA that accepts whenever the input read so far fully matches the pattern."""
    return _minimize_dfa(*_Nfa([pattern], backwards=False).determinised())


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile a DFA that scans text in reverse and accepts wherever a pattern match starts."""
    nfa = _Nfa(patterns, backwards=True)
    nfa.edges[0].append((frozenset(range(256)), 0))
    return _minimize_dfa(*nfa.determinised())


class _Nfa:
    """A Thompson NFA. State 0 is the start state, and unlabelled edges are epsilon transitions."""

    def __init__(self, patterns: Sequence[str], backwards: bool) -> None:
        if len(patterns) > _MAX_PATTERNS or not all(map(str.isascii, patterns)):
            raise ValueError(
                f"an automaton takes up to {_MAX_PATTERNS} patterns, all in ASCII"
            )
        self.edges: list[list[tuple[frozenset[int] | None, int]]] = [[]]
        self._direction = -1 if backwards else 1
        self._bits = {}
        for index, pattern in enumerate(patterns):
            parsed = syntax.parse(pattern)
            end = self._add(parsed, self._after([0]), parsed.state.flags)
            self._bits[end] = 1 << index

    def determinised(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Convert to a DFA by subset construction.

        Returns:
            Transitions by state and byte class, accept bitmasks, and the class of each byte.
        """
        labels = {
            label for edges in self.edges for label, _ in edges if label is not None
        }
        sample_bytes, byte_classes = _group_equal_rows(
            np.array([[b in label for label in labels] for b in range(256)])
        )
        reachable = np.zeros(
            (len(self.edges), len(sample_bytes), len(self.edges)), bool
        )
        for state, edges in enumerate(self.edges):
            for label, target in edges:
                if label:
                    reachable[
                        state, np.isin(sample_bytes, list(label))
                    ] |= self._closure(target)
        reachable = np.packbits(reachable, axis=2)
        accept_masks = np.array(
            [self._bits.get(state, 0) for state in range(len(reachable))], np.uint64
        )

        # Each subset is encoded as a bitset of NFA states.
        subsets = [np.packbits(self._closure(0)).tobytes()]
        subset_ids = {subsets[0]: 0}
        transitions = []
        accepts = []
        for subset in subsets:
            members = np.flatnonzero(np.unpackbits(np.frombuffer(subset, np.uint8)))
            targets = [
                row.tobytes() for row in np.bitwise_or.reduce(reachable[members])
            ]
            for target in targets:
                if subset_ids.setdefault(target, len(subsets)) == len(subsets):
                    subsets.append(target)
            transitions.append([subset_ids[target] for target in targets])
            accepts.append(np.bitwise_or.reduce(accept_masks[members]))
        return np.array(transitions), np.array(accepts), byte_classes

    def _add(self, items: Iterable, state: int, flags: int) -> int:
        """Add a sequence of parsed items after ``state`` and return its end state."""
        for opcode, value in list(items)[:: self._direction]:
            if opcode is syntax.SUBPATTERN:
                _, add_flags, del_flags, subpattern = value
                state = self._add(subpattern, state, (flags | add_flags) & ~del_flags)
            elif opcode is syntax.BRANCH:
                state = self._after(
                    [self._add(branch, state, flags) for branch in value[1]]
                )
            elif opcode is syntax.MAX_REPEAT:
                state = self._add_repeat(*value, state, flags)
            else:
                state = self._after([state], _get_matching_bytes(opcode, value, flags))
        return state

    def _add_repeat(
        self,
        min_count: int,
        max_count: int,
        subpattern: Iterable,
        state: int,
        flags: int,
    ) -> int:
        for _ in range(min_count):
            state = self._add(subpattern, state, flags)
        if max_count is syntax.MAXREPEAT:
            loop = self._after([state])
            self.edges[self._add(subpattern, loop, flags)].append((None, loop))
            return self._after([loop])
        exits = [state]
        for _ in range(max_count - min_count):
            exits.append(self._add(subpattern, exits[-1], flags))
        return self._after(exits)

    def _after(
        self, sources: Iterable[int], label: frozenset[int] | None = None
    ) -> int:
        """Add and return a new state with an edge from each source state."""
        self.edges.append([])
        for source in sources:
            self.edges[source].append((label, len(self.edges) - 1))
        return len(self.edges) - 1

    def _closure(self, state: int) -> np.ndarray:
        """Return the epsilon closure of ``state`` as a boolean mask."""
        visited = np.zeros(len(self.edges), bool)
        stack = [state]
        while stack:
            state = stack.pop()
            visited[state] = True
            stack += [
                dst
                for label, dst in self.edges[state]
                if label is None and not visited[dst]
            ]
        return visited


def _get_matching_bytes(opcode: int, value, flags: int) -> frozenset[int]:
    if opcode is syntax.IN:
        members = [
            _get_matching_bytes(*item, flags)
            for item in value
            if item[0] is not syntax.NEGATE
        ]
        class_bytes = frozenset().union(*members)
        return (
            _TEXT_BYTES - class_bytes if value[0][0] is syntax.NEGATE else class_bytes
        )
    if opcode is syntax.NOT_LITERAL:
        return _TEXT_BYTES - _get_matching_bytes(syntax.LITERAL, value, flags)
    if opcode is syntax.ANY:
        return _TEXT_BYTES if flags & re.DOTALL else _TEXT_BYTES - {ord("\n")}
    if opcode is syntax.CATEGORY:
        return frozenset(b"".join(re.findall(_CATEGORIES[value], bytes(_TEXT_BYTES))))
    if opcode is syntax.LITERAL or opcode is syntax.RANGE:
        literals = bytes(
            [value] if opcode is syntax.LITERAL else range(value[0], value[1] + 1)
        )
        return frozenset(
            literals + literals.swapcase() if flags & re.IGNORECASE else literals
        )
    raise ValueError(f"an automaton cannot match {opcode}")


def _minimize_dfa(
    transitions: np.ndarray, accepts: np.ndarray, byte_classes: np.ndarray
) -> Automaton:
    """Minimize a DFA with Moore's algorithm, refining groups until their states are equivalent."""
    representatives, groups = _group_equal_rows(accepts)
    num_groups = 0
    while len(representatives) > num_groups:
        num_groups = len(representatives)
        representatives, groups = _group_equal_rows(
            np.column_stack([groups, groups[transitions]])
        )
    table = np.ascontiguousarray(
        groups[transitions[representatives]][:, byte_classes], np.int32
    )
    is_dead = (table == np.arange(num_groups)[:, None]).all(axis=1) & (
        accepts[representatives] == 0
    )
    dead_state = int(is_dead.argmax()) if is_dead.any() else -1
    return Automaton(table, accepts[representatives], int(groups[0]), dead_state)


def _group_equal_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group equal rows, returning each group's first row index and each row's group id."""
    group_ids = {}
    groups = np.array(
        [group_ids.setdefault(row.tobytes(), len(group_ids)) for row in rows]
    )
    return np.unique(groups, return_index=True)[1], groups
