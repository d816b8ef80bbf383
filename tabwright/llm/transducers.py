"""Deterministic weighted finite-state transducers that emit one output symbol per input symbol."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from typing import Any

import numpy as np

from tabwright.llm.ragged import Ragged

# Maps (state, input symbol) to (next state, output symbol, bitmask of applied rules).
TransitionFunction = Callable[[Any, int], tuple[Hashable, int, int]]


@dataclass(frozen=True)
class Transducer:
    """Three transition tables indexed by state and input symbol. State 0 is the start, and every state is final.

    Each arc stores a bitmask of the rules it applies, and its weight is the product of those rules' factors. Storing
    the bitmask instead of the weight allows the factors to be learned after the transducers have been composed.
    """

    targets: np.ndarray
    outputs: np.ndarray
    rules: np.ndarray

    @classmethod
    def tabulate(
        cls, start: Hashable, transition: TransitionFunction, n_symbols: int
    ) -> Transducer:
        """Build the transition tables for all states reachable from ``start``."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            for symbol in range(n_symbols):
                target, output, rules = transition(state, symbol)
                if target not in state_ids:
                    state_ids[target] = len(states)
                    states.append(target)
                arcs.append((state_ids[target], output, rules))
        return cls(*np.array(arcs, np.int32).T.reshape(3, len(states), n_symbols))

    def compose(self, other: Transducer) -> Transducer:
        """Return a single transducer equivalent to feeding this transducer's output into ``other``.

        Its states are the reachable state pairs, each encoded as one integer.
        """
        state_pairs = np.zeros(1, np.int32)
        while True:
            self_states, other_states = np.divmod(state_pairs, len(other.targets))
            other_arcs = other_states[:, None], self.outputs[self_states]
            targets = (
                self.targets[self_states] * len(other.targets)
                + other.targets[other_arcs]
            )
            reachable = np.union1d(state_pairs, targets)
            if len(reachable) == len(state_pairs):
                rules = self.rules[self_states] | other.rules[other_arcs]
                return Transducer(
                    np.searchsorted(state_pairs, targets),
                    other.outputs[other_arcs],
                    rules,
                )
            state_pairs = reachable

    def run(
        self, sequences: Ragged, initial_states: np.ndarray | int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the output symbol and rule bitmask at each position, vectorised across all sequences."""
        longest_first = np.argsort(-sequences.lengths)
        starts = sequences.starts[longest_first]
        lengths = sequences.lengths[longest_first]
        states = np.broadcast_to(initial_states, len(sequences))[longest_first]
        visited_states = np.zeros(len(sequences.values), np.int32)
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        for offset, n_active in enumerate(active_counts.tolist()):
            positions = starts[:n_active] + offset
            states = states[:n_active]
            visited_states[positions] = states
            states = self.targets[states, sequences.values[positions]]
        return (
            self.outputs[visited_states, sequences.values],
            self.rules[visited_states, sequences.values],
        )


def compute_arc_weights(rules: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Return the arc weight for each rule bitmask: the product of the factors of the applied rules."""
    rule_bits = np.arange(2 ** len(factors))[:, None] >> np.arange(len(factors)) & 1
    return np.where(rule_bits, factors, 1.0).prod(axis=1)[rules]
