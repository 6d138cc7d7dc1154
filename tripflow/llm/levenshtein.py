"""Fuzzy lexicon matching with a Levenshtein automaton, using one transition per character."""

from collections.abc import Iterable
from dataclasses import dataclass, field

# Trailing wildcard that makes a term match any word with that prefix.
ANY_ENDING = "*"

# Leetspeak substitutions used to evade filters. These do not count as edits.
LOOK_ALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}

MAX_STATES = 50_000


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for a term, based on its length.

    Short words and prefixes allow no edits, which would cause too many false positives.
    """
    length = len(term.removesuffix(ANY_ENDING))
    if length <= 4:
        return 0
    return 1 if length <= 8 else 2


@dataclass(eq=False, slots=True)
class _Node:
    """A trie node. ``budget`` is the maximum edit distance allowed by any term in its subtree."""

    children: dict[str, "_Node"] = field(default_factory=dict)
    budget: int = 0
    term: str | None = None


@dataclass(eq=False, slots=True)
class _State:
    """The trie nodes reachable from the input so far, each with its minimum edit distance."""

    reach: dict[_Node, int]
    matches: list[tuple[str, int]]
    moves: dict[str, "_State"] = field(default_factory=dict)


class LexiconAutomaton:
    """The intersection of a word's Levenshtein automaton with the trie of a lexicon.

    A state pairs trie nodes with edit counts, so terms with a common prefix share computation
    (Schulz and Mihov, 2002). States are built lazily and cached across words. The cache is cleared
    once it exceeds ``MAX_STATES``.
    """

    def __init__(self, terms: Iterable[str]):
        self._root = _Node()
        for term in terms:
            path = [self._root]
            for char in term:
                path.append(path[-1].children.setdefault(char, _Node()))
            path[-1].term = term
            for node in path:
                node.budget = max(node.budget, allowed_edits(term))
        self._forget_states()

    def matches(self, word: str) -> list[tuple[str, int]]:
        """Return ``(term, distance)`` for each term that matches ``word`` within its edit limit."""
        if len(self._states) > MAX_STATES:
            self._forget_states()
        state = self._start
        for char in word:
            state = state.moves.get(char) or self._add_move(state, char)
            if not state.reach:
                break
        return state.matches

    def _forget_states(self) -> None:
        self._states: dict[frozenset, _State] = {}
        self._start = self._state([(self._root, 0)])

    def _add_move(self, state: _State, char: str) -> _State:
        match_labels = (char, LOOK_ALIKES.get(char), ANY_ENDING)
        successors = []
        for node, edits in state.reach.items():
            is_wildcard = node.term is not None and node.term.endswith(ANY_ENDING)
            successors.append((node, edits + (not is_wildcard)))
            successors += [
                (child, edits + (label not in match_labels))
                for label, child in node.children.items()
            ]
        state.moves[char] = self._state(successors)
        return state.moves[char]

    def _state(self, pending: list[tuple[_Node, int]]) -> _State:
        """Get or create the state for the epsilon closure of the given ``(node, edits)`` pairs.

        The closure adds every node reachable by skipping characters of a term.
        """
        min_edits: dict[_Node, int] = {}
        while pending:
            node, edits = pending.pop()
            if edits < min_edits.get(node, node.budget + 1):
                min_edits[node] = edits
                for label, child in node.children.items():
                    pending.append((child, edits + (label != ANY_ENDING)))
        key = frozenset(min_edits.items())
        if key not in self._states:
            terms = (
                (node.term, edits) for node, edits in min_edits.items() if node.term
            )
            matches = sorted(
                (term, edits) for term, edits in terms if edits <= allowed_edits(term)
            )
            self._states[key] = _State(min_edits, matches)
        return self._states[key]
