"""Fuzzy-match words against a lexicon by edit distance."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

MAX_STATES = 100_000


def max_edit_distance(term: str) -> int:
    """Return the edit limit for a term. Short terms allow fewer edits to avoid false positives."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


@dataclass(eq=False, slots=True)
class _Node:
    """A trie node with the largest edit budget of any term passing through it."""

    budget: int = 0
    term: str | None = None
    children: dict[str, "_Node"] = field(default_factory=dict)


@dataclass(eq=False, slots=True)
class _State:
    """A DFA state: the trie nodes reachable from the input so far, each with its minimum edits."""

    edits: dict[_Node, int]
    matches: dict[str, int]
    following: dict[str, "_State"] = field(default_factory=dict)


class FuzzyLexicon:
    """A lexicon indexed by a forward trie and a reversed trie.

    One half of a misspelled term contains at most half of its edits. Each trie can therefore use a
    lower edit limit in the first half of a term, where branching is high, and together they still
    find every match (Mihov and Schulz, "Fast Approximate Search in Large Dictionaries", 2004).
    """

    def __init__(
        self, terms: Iterable[str], max_edits: Callable[[str], int] = max_edit_distance
    ) -> None:
        limits = {term: max_edits(term) for term in terms}
        self._forward = _LevenshteinAutomaton(
            {term: (limit // 2, limit) for term, limit in limits.items()}
        )
        self._backward = _LevenshteinAutomaton(
            {
                term[::-1]: ((limit - 1) // 2, limit)
                for term, limit in limits.items()
                if limit
            }
        )

    def matches(self, word: str) -> dict[str, int]:
        """Return the terms that match ``word`` within their edit limits, with their distances."""
        distances = self._forward.matches(word)
        for reversed_term, edits in self._backward.matches(word[::-1]).items():
            term = reversed_term[::-1]
            distances = distances | {term: min(edits, distances.get(term, edits))}
        return distances


class _LevenshteinAutomaton:
    """The Levenshtein automata of all words, intersected with a trie of terms.

    The product automaton is determinized lazily. Words share prefixes, so nearly every character
    costs one cached transition lookup, and most words are rejected after a few characters.
    """

    def __init__(self, limits: Mapping[str, tuple[int, int]]) -> None:
        """Build the trie from a mapping of term to (first-half edit limit, total edit limit)."""
        self._limits, self._root = limits, _Node()
        for term, (prefix_limit, limit) in limits.items():
            path = [self._root]
            for char in term:
                path.append(path[-1].children.setdefault(char, _Node()))
            for depth, node in enumerate(path):
                node.budget = max(
                    node.budget, prefix_limit if depth < len(term) // 2 else limit
                )
            path[-1].term = term
        self._restart()

    def matches(self, word: str) -> dict[str, int]:
        if len(self._states) > MAX_STATES:
            self._restart()
        state = self._start
        for char in word:
            state = state.following.get(char) or self._read(state, char)
            if not state.edits:
                break
        return state.matches

    def _restart(self) -> None:
        self._states: dict[frozenset, _State] = {}
        self._start = self._state_of([(self._root, 0)])

    def _read(self, state: _State, char: str) -> _State:
        """Compute and cache the transition on ``char`` as an insertion, substitution or match."""
        frontier = []
        for node, edits in state.edits.items():
            if edits < node.budget:
                frontier += [
                    (target, edits + 1) for target in (node, *node.children.values())
                ]
            if char in node.children:
                frontier.append((node.children[char], edits))
        state.following[char] = self._state_of(frontier)
        return state.following[char]

    def _state_of(self, frontier: list[tuple[_Node, int]]) -> _State:
        """Add the nodes reachable by deletions (epsilon closure) and return the interned state."""
        min_edits: dict[_Node, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, node.budget + 1):
                min_edits[node] = edits
                if edits < node.budget:
                    frontier += [(child, edits + 1) for child in node.children.values()]
        key = frozenset(min_edits.items())
        if key not in self._states:
            terms = [
                (node.term, edits)
                for node, edits in min_edits.items()
                if node.term is not None
            ]
            matches = {
                term: edits for term, edits in terms if edits <= self._limits[term][1]
            }
            self._states[key] = _State(min_edits, matches)
        return self._states[key]
