"""Fuzzy matching of words against a lexicon within a bounded edit distance."""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketbook.llm.arrays import counts_to_bounds, to_utf8_bytes

SUFFIX_WILDCARD = "*"

_MAX_STATES = 100_000


def edit_budget(term: str) -> int:
    """Return the maximum edit distance for a term. Short terms get fewer edits, or they would match too many words."""
    length = len(term.removesuffix(SUFFIX_WILDCARD))
    return (length >= 5) + (length >= 9)


@dataclass(eq=False)
class _Node:
    """A trie node with the maximum edit `budget` in its subtree. An `open` node matches and loops on any character."""

    children: dict[str, "_Node"] = field(default_factory=dict)
    budget: int = 0
    term: int | None = None
    open: bool = False


@dataclass(eq=False)
class _State:
    """A DFA state: the minimum edit distance from the input so far to each active trie node, and the best match."""

    edits: dict[_Node, int]
    match: tuple[int, int] | None
    moves: dict[str, "_State | None"] = field(default_factory=dict)


class LexiconAutomaton:
    """A Levenshtein automaton intersected with the trie of a lexicon, and lazily converted to a DFA.

    Terms with a common prefix share states, and a branch is pruned once it exceeds its edit budget. After warm-up, a
    word costs one lookup per character until no branch remains. A trailing `*` matches one or more characters.
    """

    def __init__(self, terms: Sequence[str]):
        self._budgets = [edit_budget(term) for term in terms]
        self._root = _Node()
        for term_idx, term in enumerate(terms):
            path = [self._root]
            for char in [*term[:-1], ""] if term.endswith(SUFFIX_WILDCARD) else term:
                path.append(path[-1].children.setdefault(char, _Node(open=not char)))
            path[-1].term = term_idx
            for node in path:
                node.budget = max(node.budget, self._budgets[term_idx])
        self._restart()

    def _restart(self) -> None:
        self._states: dict[frozenset, _State] = {}
        self._start = self._state([(self._root, 0)])

    def _state(self, frontier: list[tuple[_Node, int]]) -> _State | None:
        """Get or create the state for these nodes and all nodes reachable by deleting characters from a term."""
        min_edits: dict[_Node, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, node.budget + 1):
                min_edits[node] = edits
                frontier += [(child, edits + 1) for child in node.children.values()]
        key = frozenset(min_edits.items())
        if min_edits and key not in self._states:
            candidates = [
                (edits, node.term)
                for node, edits in min_edits.items()
                if node.term is not None
            ]
            matches = [
                (edits, term_idx)
                for edits, term_idx in candidates
                if edits <= self._budgets[term_idx]
            ]
            self._states[key] = _State(min_edits, min(matches, default=None))
        return self._states.get(key)

    def _move(self, state: _State, char: str) -> _State | None:
        frontier = []
        for node, edits in state.edits.items():
            frontier.append((node, edits + (not node.open)))
            frontier += [
                (child, edits + (label not in (char, "")))
                for label, child in node.children.items()
            ]
        state.moves[char] = self._state(frontier)
        return state.moves[char]

    def match(self, word: str) -> tuple[int, int] | None:
        """Return the edit distance and index of the closest matching term, or None. Ties go to the first term."""
        if len(self._states) > _MAX_STATES:
            self._restart()
        state = self._start
        for char in word:
            state = (
                state.moves[char] if char in state.moves else self._move(state, char)
            )
            if state is None:
                return None
        return state.match

    def accepts(self, words: pa.Array) -> np.ndarray:
        """Return a mask of the words with a `match`. Each vectorised step looks up each distinct transition once."""
        if len(self._states) > _MAX_STATES:
            self._restart()
        code_points = np.frombuffer(
            to_utf8_bytes(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        bounds = counts_to_bounds(pc.utf8_length(words).to_numpy())
        accepted = np.zeros(len(words), bool)
        word_idx, positions, state_idx, states = (
            np.arange(len(words)),
            bounds[:-1],
            np.zeros(len(words), np.int64),
            [self._start],
        )
        while len(word_idx):
            at_end = positions == bounds[word_idx + 1]
            accepted[word_idx[at_end]] = np.array(
                [bool(state and state.match) for state in states]
            )[state_idx[at_end]]
            active = (
                ~at_end & np.array([state is not None for state in states])[state_idx]
            )
            transitions = pa.array(
                state_idx[active] << 32 | code_points[positions[active]]
            ).dictionary_encode()
            next_states, target_indices = {}, []
            for transition in transitions.dictionary.to_numpy().tolist():
                state, char = states[transition >> 32], chr(transition & 0xFFFFFFFF)
                target = (
                    state.moves[char]
                    if char in state.moves
                    else self._move(state, char)
                )
                target_indices.append(next_states.setdefault(target, len(next_states)))
            word_idx, positions, states = (
                word_idx[active],
                positions[active] + 1,
                list(next_states),
            )
            state_idx = np.array(target_indices, np.int64)[
                transitions.indices.to_numpy()
            ]
        return accepted
