"""Small weighted finite-state transducers and the grammar of toxic clauses."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator
from dataclasses import dataclass

#: What the lexicons make of a word; ``end`` closes a clause.
SYMBOLS = ("word", "insult", "threat", "target", "not", "said", "end")
#: What the grammar makes of a matched word.
MATCHES = ("insult", "aimed insult", "threat", "denied", "reported")
SCOPE = 3


@dataclass(frozen=True)
class Transducer:
    """Deterministic: an arc leads from a state and a symbol to the next state, a
    weight and an output symbol.  A symbol without an arc is passed on unchanged."""

    start: Hashable
    arcs: dict[tuple[Hashable, str], tuple[Hashable, float, str]]

    def step(self, state: Hashable, symbol: str) -> tuple[Hashable, float, str]:
        return self.arcs.get((state, symbol), (state, 1.0, symbol))

    def then(self, after: Transducer) -> Transducer:
        """The composition, which feeds the outputs of this transducer to ``after``."""
        start = (self.start, after.start)
        arcs, todo, met = {}, [start], {start}
        while todo:
            state = todo.pop()
            for symbol in SYMBOLS:
                first, weight, middle = self.step(state[0], symbol)
                second, more, out = after.step(state[1], middle)
                arcs[state, symbol] = ((first, second), weight * more, out)
                if (first, second) not in met:
                    met.add((first, second))
                    todo.append((first, second))
        return Transducer(start, arcs)

    def run(self, symbols: Iterable[str]) -> Iterator[tuple[float, str]]:
        state = self.start
        for symbol in symbols:
            state, weight, out = self.step(state, symbol)
            yield weight, out


def _aimed() -> Transducer:
    """An insult soon after its target weighs more."""
    arcs = {}
    for left in range(SCOPE + 1):
        arcs[left, "target"] = (SCOPE, 1.0, "target")
        arcs[left, "end"] = (0, 1.0, "end")
        arcs[left, "insult"] = (left, 1.5, "aimed insult") if left else (0, 1.0, "insult")
        for symbol in ("word", "threat", "not", "said"):
            arcs[left, symbol] = (max(0, left - 1), 1.0, symbol)
    return Transducer(0, arcs)


def _threats() -> Transducer:
    """A threatening word counts once its target follows."""
    arcs = {}
    for left in range(SCOPE + 1):
        arcs[left, "threat"] = (SCOPE, 1.0, "word")
        arcs[left, "end"] = (0, 1.0, "end")
        arcs[left, "target"] = (0, 1.5, "threat") if left else (0, 1.0, "word")
        arcs[left, "word"] = (max(0, left - 1), 1.0, "word")
    return Transducer(0, arcs)


def _denied() -> Transducer:
    """A negation covers the matches in the next words."""
    arcs = {}
    for left in range(SCOPE + 1):
        arcs[left, "not"] = (SCOPE, 1.0, "word")
        arcs[left, "end"] = (0, 1.0, "end")
        arcs[left, "word"] = (max(0, left - 1), 1.0, "word")
        for match in ("insult", "aimed insult", "threat") if left else ():
            arcs[left, match] = (left - 1, 1.0, "denied")
    return Transducer(0, arcs)


def _reported() -> Transducer:
    """What follows a verb of saying in a clause is somebody else's."""
    arcs = {(False, "said"): (True, 1.0, "word"), (True, "said"): (True, 1.0, "word"), (True, "end"): (False, 1.0, "end")}
    return Transducer(False, arcs | {(True, m): (True, 1.0, "reported") for m in MATCHES})


def grammar() -> Transducer:
    """Word symbols to matches."""
    return _aimed().then(_threats()).then(_denied()).then(_reported())
