"""A word-level suffix automaton that tracks the first occurrence of each substring."""

from bisect import bisect_left, bisect_right
from collections.abc import Hashable, Iterable, Sequence

Document = tuple[int, int]
Passage = tuple[Document, int, Sequence[bytes]]

_ROOT = 0


class SuffixAutomaton:
    """Accepts every contiguous word sequence in the given passages (Blumer et al., 1985).

    A passage is a tuple of (document sort key, word offset in the document, words). The automaton
    has at most two states and three transitions per word.
    """

    def __init__(self, passages: Iterable[Passage]):
        passages = sorted(passages)
        self._documents = sorted({doc_key for doc_key, _, _ in passages})
        self._moves: list[dict[Hashable, int]] = [{}]
        self._links = [-1]
        self._depths = [0]
        self._first_ends = [0]
        state = _ROOT
        for separator, (doc_key, start, words) in enumerate(passages):
            for position, word in enumerate(
                [*words, separator], self._origin(doc_key) + start
            ):
                state = self._extend(state, word, position)

    def matching_statistics(self, passage: Passage) -> list[int]:
        """Return the length of the longest substring ending at each word that also occurs earlier."""
        doc_key, start, words = passage
        transitions = self._moves
        suffix_links = self._links
        depths = self._depths
        first_ends = self._first_ends
        state, length, match_lengths = _ROOT, 0, []
        for position, word in enumerate(words, self._origin(doc_key) + start):
            while True:
                target = transitions[state].get(word)
                if target is not None and first_ends[target] < position:
                    state, length = target, length + 1
                    break
                if state == _ROOT:
                    break
                state = suffix_links[state]
                length = depths[state]
            match_lengths.append(length)
        return match_lengths

    def _origin(self, doc_key: Document) -> int:
        """Return a document's global start position, in corpus order even if it is not indexed."""
        indexed_keys = self._documents
        return (
            bisect_left(indexed_keys, doc_key) + bisect_right(indexed_keys, doc_key)
        ) << 32

    def _extend(self, state: int, word: Hashable, position: int) -> int:
        transitions = self._moves
        suffix_links = self._links
        depths = self._depths
        new_state = self._add_state({}, _ROOT, depths[state] + 1, position)
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = suffix_links[state]
        if state < 0:
            return new_state
        target = transitions[state][word]
        if depths[target] == depths[state] + 1:
            suffix_links[new_state] = target
            return new_state
        clone = self._add_state(
            transitions[target].copy(),
            suffix_links[target],
            depths[state] + 1,
            self._first_ends[target],
        )
        suffix_links[target] = suffix_links[new_state] = clone
        while state >= 0 and transitions[state][word] == target:
            transitions[state][word] = clone
            state = suffix_links[state]
        return new_state

    def _add_state(
        self, transitions: dict, suffix_link: int, depth: int, first_end: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._depths.append(depth)
        self._first_ends.append(first_end)
        return len(self._links) - 1
