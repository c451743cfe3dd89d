"""A word-level generalized suffix automaton over multiple passages (Blumer et al., 1985)."""

import marshal
from collections.abc import Iterable

import zstandard

_ROOT = 0


class SuffixAutomaton:
    """Recognizes every word sequence in its passages and tracks the rank of the first passage containing each.

    For ``n`` words it has at most ``2n`` states and ``3n`` transitions.
    """

    def __init__(self):
        self._symbols: dict[bytes, int] = {}
        self._moves: list[dict[int, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._first_ranks = [0]

    def add(self, words: Iterable[bytes], rank: int) -> None:
        """Add a passage. Passages must be added in non-decreasing rank order."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        first_ranks = self._first_ranks

        def add_state(
            length: int, link: int, state_transitions: dict[int, int], first_rank: int
        ) -> int:
            transitions.append(state_transitions)
            links.append(link)
            lengths.append(length)
            first_ranks.append(first_rank)
            return len(transitions) - 1

        def get_or_clone_target(state: int, symbol: int) -> int:
            """Return the state whose longest sequence is that of ``state`` plus ``symbol``, cloning if needed."""
            target = transitions[state][symbol]
            if lengths[target] == lengths[state] + 1:
                return target
            links[target] = clone = add_state(
                lengths[state] + 1,
                links[target],
                {**transitions[target]},
                first_ranks[target],
            )
            while state >= _ROOT and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = links[state]
            return clone

        last = _ROOT
        for word in words:
            symbol = self._symbols.setdefault(word, len(self._symbols))
            if symbol in transitions[last]:
                last = get_or_clone_target(last, symbol)
                continue
            state, last = last, add_state(lengths[last] + 1, _ROOT, {}, rank)
            while state >= _ROOT and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = links[state]
            if state >= _ROOT:
                links[last] = get_or_clone_target(state, symbol)

    def matching_statistics(self, words: Iterable[bytes], before: int) -> list[int]:
        """Return the length of the longest match ending at each word, among passages with rank below ``before``."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        first_ranks = self._first_ranks
        state, length, match_lengths = _ROOT, 0, []
        for symbol in map(self._symbols.get, words):
            while (target := transitions[state].get(symbol)) is None or first_ranks[
                target
            ] >= before:
                if state == _ROOT:
                    break
                state = links[state]
                length = lengths[state]
            else:
                state, length = target, length + 1
            match_lengths.append(length)
        return match_lengths

    def to_bytes(self) -> bytes:
        return zstandard.compress(marshal.dumps(vars(self), 2), level=1)

    @classmethod
    def from_bytes(cls, data: bytes) -> "SuffixAutomaton":
        automaton = cls()
        vars(automaton).update(marshal.loads(zstandard.decompress(data)))
        return automaton
