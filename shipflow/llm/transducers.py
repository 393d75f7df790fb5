"""Small weighted finite-state transducers and their composition.

A transducer reads one symbol after another, moves between states, and writes a symbol with a factor for each. A
composition feeds what one writes to the next, so each can be stated and tested alone and all run in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Transducer:
    """``arcs`` maps (state, symbol) to the next state, the symbol written and a factor.

    A symbol without an arc is written as it is and keeps the state. A path may begin in any state of ``starts``
    and counts only if it ends in one of ``ends``.
    """

    starts: tuple
    ends: frozenset
    arcs: dict[tuple, tuple]

    def step(self, state, symbol: str) -> tuple:
        return self.arcs.get((state, symbol), (state, symbol, 1.0))

    def then(self, other: Transducer, alphabet) -> Transducer:
        """The transducer that hands what this one writes to ``other``, for input symbols of ``alphabet``."""
        starts = tuple((a, b) for a in self.starts for b in other.starts)
        arcs, seen, todo = {}, set(starts), list(starts)
        while todo:
            state = todo.pop()
            for symbol in alphabet:
                here, between, factor = self.step(state[0], symbol)
                there, written, further = other.step(state[1], between)
                arcs[state, symbol] = (here, there), written, factor * further
                if (here, there) not in seen:
                    seen.add((here, there))
                    todo.append((here, there))
        return Transducer(starts, frozenset(s for s in seen if s[0] in self.ends and s[1] in other.ends), arcs)

    def heaviest(self, symbols: list[tuple[str, float]], counted: str) -> float:
        """The largest sum, over all paths that count, of weight times factor where ``counted`` is written."""
        best = 0.0
        for state in self.starts:
            total = 0.0
            for symbol, weight in symbols:
                state, written, factor = self.step(state, symbol)
                if written == counted:
                    total += weight * factor
            if state in self.ends:
                best = max(best, total)
        return best
