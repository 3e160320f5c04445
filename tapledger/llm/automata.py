"""Probabilistic automata inferred from example strings by ALERGIA (Carrasco and Oncina, 1994).

Random credentials rarely share a long literal prefix, so the prefix tree branches on character
class. Each state still counts its outgoing literal characters, which distinguishes a fixed prefix
from the random suffix that follows.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

ALPHABET = string.ascii_letters + string.digits + "+/_.=-"

_END_SYMBOL = ""
_CLASSES = str.maketrans(
    string.ascii_letters + string.digits, "a" * 26 + "A" * 26 + "0" * 10
)


@dataclass(eq=False)
class _State:
    symbols: Counter = field(default_factory=Counter)
    successors: dict[str, _State] = field(default_factory=dict)


@dataclass(frozen=True)
class Automaton:
    """A probabilistic finite automaton with costs measured in bits.

    For each state, ``moves`` maps a symbol to its next state and cost, and ``endings`` holds the
    cost of terminating in that state.
    """

    moves: tuple[dict[str, tuple[int, float]], ...]
    endings: tuple[float, ...]

    @classmethod
    def infer(cls, examples: Iterable[str], significance: float = 0.01) -> Automaton:
        """Infer an automaton from the prefix tree of ``examples`` by red-blue state merging.

        Each candidate is merged into the first compatible red (finalized) state, or becomes red
        itself. Two states are compatible if Hoeffding's test at ``significance`` distinguishes
        neither them nor any pair of states reached from them by the same string.
        """
        red_states = {_build_prefix_tree(examples): 0}
        while transition := _select_merge_candidate(red_states):
            parent, char_class = transition
            candidate = parent.successors[char_class]
            target = next(
                (s for s in red_states if _are_compatible(s, candidate, significance)),
                None,
            )
            if target is None:
                red_states[candidate] = len(red_states)
            else:
                parent.successors[char_class] = target
                _merge_states(target, candidate)
        transitions = tuple(
            _build_transitions(state, red_states) for state in red_states
        )
        return cls(
            transitions,
            tuple(_symbol_cost_bits(state, _END_SYMBOL) for state in red_states),
        )

    def bits(self, text: str) -> float:
        """Return the negative log2 probability of ``text``, or infinity if no path accepts it."""
        state, total = 0, 0.0
        for symbol in text:
            transition = self.moves[state].get(symbol)
            if transition is None:
                return math.inf
            state = transition[0]
            total = total + transition[1]
        return total + self.endings[state]


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol, char_class in zip(
            example, example.translate(_CLASSES), strict=True
        ):
            state.symbols[symbol] += 1
            if char_class not in state.successors:
                state.successors[char_class] = _State()
            state = state.successors[char_class]
        state.symbols[_END_SYMBOL] += 1
    return root


def _select_merge_candidate(red_states: dict[_State, int]) -> tuple[_State, str] | None:
    """Return the transition from a red state to the most frequently visited non-red state."""
    edges = (
        (s, label)
        for s in red_states
        for label, dst in s.successors.items()
        if dst not in red_states
    )
    return max(
        edges,
        key=lambda edge: edge[0].successors[edge[1]].symbols.total(),
        default=None,
    )


def _are_compatible(red_state: _State, candidate: _State, significance: float) -> bool:
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    pairs = [(red_state, candidate)]
    while pairs:
        left, right = pairs.pop()
        n, m = left.symbols.total(), right.symbols.total()
        tolerance = hoeffding_factor * (n**-0.5 + m**-0.5)
        if tolerance >= 1:
            continue
        diffs = {
            s: left.symbols[s] / n - right.symbols[s] / m
            for s in left.symbols | right.symbols
        }
        class_diffs = Counter()
        for symbol, diff in diffs.items():
            class_diffs[symbol.translate(_CLASSES)] += diff
        if max(map(abs, [*diffs.values(), *class_diffs.values()])) > tolerance:
            return False
        shared_classes = left.successors.keys() & right.successors.keys()
        pairs += [(left.successors[c], right.successors[c]) for c in shared_classes]
    return True


def _merge_states(red_state: _State, candidate: _State) -> None:
    pairs = [(red_state, candidate)]
    while pairs:
        target, source = pairs.pop()
        target.symbols.update(source.symbols)
        for char_class, successor in source.successors.items():
            if char_class in target.successors:
                pairs.append((target.successors[char_class], successor))
            else:
                target.successors[char_class] = successor


def _build_transitions(
    state: _State, state_ids: dict[_State, int]
) -> dict[str, tuple[int, float]]:
    successors = ((s, state.successors.get(s.translate(_CLASSES))) for s in ALPHABET)
    return {
        s: (state_ids[dst], _symbol_cost_bits(state, s))
        for s, dst in successors
        if dst is not None
    }


def _symbol_cost_bits(state: _State, symbol: str) -> float:
    """Return the cost of ``symbol`` in bits, with additive smoothing.

    One pseudocount is spread over all symbols so that unseen symbols have nonzero probability.
    """
    smoothed_count = state.symbols[symbol] + 1 / (len(ALPHABET) + 1)
    return math.log2((state.symbols.total() + 1) / smoothed_count)
