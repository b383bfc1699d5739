"""A lexicon that also finds misspelled terms."""

from __future__ import annotations

from functools import lru_cache

END = "$"  # closes a whole-word term in the lexicon's notation


class FuzzyLexicon:
    """Levenshtein automata of distance 1 for all terms at once, run on the terms' trie.

    A state is a set of (trie node, edits so far). States are worked out when a word first
    needs them and kept, so most words cost one table lookup a letter and end after a few.
    Letters that no term has are one and the same letter to the automaton, which bounds the
    number of states by the lexicon. A term ending in ``$`` is a whole word; another one is a
    stem that any word may start with. Misspellings count from ``fuzzy_from`` letters for whole
    words and one more for stems, which are matched by more words.
    """

    def __init__(self, terms: list[str], fuzzy_from: int = 5) -> None:
        self.terms = sorted(set(terms))
        self.next: list[dict[str, int]] = [{}]
        self.reach = [0]  # edits allowed at a node: 1 if a term long enough runs through it
        self.whole: dict[int, int] = {}
        self.stems: dict[int, int] = {}
        self.fuzzy = [len(t) > fuzzy_from for t in self.terms]  # the closing mark is the whole word's one more
        for number, term in enumerate(self.terms):
            node, letters = 0, term.rstrip(END)
            edits = int(self.fuzzy[number])
            self.reach[0] = max(self.reach[0], edits)
            for letter in letters:
                node = self.next[node].setdefault(letter, len(self.next))
                if node == len(self.reach):
                    self.next.append({})
                    self.reach.append(0)
                self.reach[node] = max(self.reach[node], edits)
            (self.whole if term.endswith(END) else self.stems)[node] = number
        self.letters = {letter for node in self.next for letter in node}
        self.states: list[dict[str, int]] = []
        self.numbers: dict[tuple, int] = {}
        self.at: list[tuple] = []
        self.start = self._state(self._skip({(0, 0)}), None)
        self.find = lru_cache(1 << 17)(self._find)

    def _skip(self, positions: set[tuple[int, int]]) -> set[tuple[int, int]]:
        """Also the positions after leaving out one letter of a term."""
        return positions | {(n, 1) for node, edits in positions if not edits for n in self.next[node].values() if self.reach[n]}

    def _best(self, found, positions, ends: dict[int, int]):
        """The match with the fewest edits, then the first term: (edits, term)."""
        new = [(edits, ends[node]) for node, edits in positions if node in ends and (not edits or self.fuzzy[ends[node]])]
        return min([*new, *([found] if found else [])], default=None)

    def _state(self, positions: set[tuple[int, int]], found) -> int:
        found = self._best(found, positions, self.stems)
        key = (frozenset(positions), found)
        if key not in self.numbers:
            self.numbers[key] = len(self.at)
            self.at.append(key)
            self.states.append({})
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        positions, found = self.at[state]
        after = {(self.next[node][letter], edits) for node, edits in positions if letter in self.next[node]}
        for node, edits in positions:
            if not edits and self.reach[node]:
                after.add((node, 1))  # a letter too many
                after |= {(n, 1) for n in self.next[node].values() if self.reach[n]}  # a wrong letter
        return self._state(self._skip(after), found)

    def _find(self, word: str) -> tuple[int, int] | None:
        state = self.start
        for letter in word:
            letter = letter if letter in self.letters else ""
            after = self.states[state].get(letter)
            if after is None:
                after = self.states[state][letter] = self._step(state, letter)
            state = after
            if not self.at[state][0]:
                break
        positions, found = self.at[state]
        return self._best(found, positions, self.whole)
