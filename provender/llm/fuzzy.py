"""Find misspelt lexicon terms with a Levenshtein automaton that runs over the lexicon's trie."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field


def max_edit_distance(term: str) -> int:
    """Allow one edit from 5 letters and two from 9. Short terms give too many false positives."""
    return (len(term) >= 5) + (len(term) >= 9)


@dataclass(eq=False)
class _TrieNode:
    """A term prefix. ``budget`` is the maximum edit distance allowed by any term with it."""

    children: dict[str, _TrieNode] = field(default_factory=dict)
    term: str | None = None
    budget: int = 0


@dataclass(eq=False)
class _AutomatonState:
    """The trie nodes reachable from the input consumed so far, each with its edit distance.

    ``swaps`` holds the pending transpositions: the expected next character, the node reached by
    transposing it with the previous one, and the resulting edit distance.
    """

    distances: dict[_TrieNode, int]
    swaps: frozenset[tuple[str, _TrieNode, int]]
    nearest: tuple[int, str] | None
    moves: dict[str, _AutomatonState | None] = field(default_factory=dict)


class TermMatcher:
    """The intersection of the terms' Levenshtein automata with their trie.

    States are built lazily and cached, so matching a word costs one lookup per character, and
    most words are rejected after two or three. Transposing two adjacent characters counts as one
    edit. The first character must match exactly.
    """

    def __init__(self, terms: Iterable[str]):
        root = _TrieNode()
        for term in terms:
            node = root
            for char in term:
                node = node.children.setdefault(char, _TrieNode())
                node.budget = max(node.budget, max_edit_distance(term))
            node.term = term
        self._states: dict[tuple[frozenset, frozenset], _AutomatonState] = {}
        self._starts = {
            char: self._state([(node, 0)]) for char, node in root.children.items()
        }

    def nearest(self, word: str) -> tuple[int, str] | None:
        """Return the closest match as (distance, term), or None. Ties go to the smallest term."""
        state = self._starts.get(word[:1])
        for char in word[1:]:
            if state is None:
                return None
            if char not in state.moves:
                state.moves[char] = self._step(state, char)
            state = state.moves[char]
        return state and state.nearest

    def _step(self, state: _AutomatonState, char: str) -> _AutomatonState | None:
        """Consume a character as an insertion, match, substitution or half of a transposition."""
        candidates = [
            (node, edits)
            for expected_char, node, edits in state.swaps
            if expected_char == char
        ]
        transpositions = frozenset(
            (skipped_char, grandchild, edits + 1)
            for node, edits in state.distances.items()
            for skipped_char, child in node.children.items()
            if (grandchild := child.children.get(char)) and edits < grandchild.budget
        )
        for node, edits in state.distances.items():
            candidates.append((node, edits + 1))
            candidates += [
                (child, edits + (edge_char != char))
                for edge_char, child in node.children.items()
            ]
        return self._state(candidates, transpositions)

    def _state(
        self,
        candidates: list[tuple[_TrieNode, int]],
        transpositions: frozenset = frozenset(),
    ) -> _AutomatonState | None:
        """Build a state, adding nodes reachable by deletions and pruning those over budget."""
        distances: dict[_TrieNode, int] = {}
        while candidates:
            node, edits = candidates.pop()
            if edits < distances.get(node, node.budget + 1):
                distances[node] = edits
                candidates += [(child, edits + 1) for child in node.children.values()]
        if not distances:
            return None
        matches = [
            (edits, node.term)
            for node, edits in distances.items()
            if node.term and edits <= max_edit_distance(node.term)
        ]
        state = _AutomatonState(distances, transpositions, min(matches, default=None))
        return self._states.setdefault(
            (frozenset(distances.items()), transpositions), state
        )
