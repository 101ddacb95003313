"""Learn the format of a set of ASCII strings as a probabilistic automaton.

Implements ALERGIA (Carrasco and Oncina, "Learning Stochastic Regular Grammars by Means of a State
Merging Method"): build a prefix tree, then merge states whose suffix distributions a Hoeffding
test can't distinguish. A fixed prefix stays a chain of states, and a random suffix becomes a loop.
"""

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np

_END_SYMBOL = 0
_NUM_SYMBOLS = 128


@dataclass(frozen=True)
class Automaton:
    """Log-probability and transition tables, indexed by state and symbol. The start state is 0."""

    log_chances: np.ndarray
    successors: np.ndarray

    def log_likelihoods(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each ``data[start:end]``, vectorized across strings."""
        longest_first = np.argsort(starts - ends)
        starts, lengths = starts[longest_first], (ends - starts)[longest_first]
        states = np.zeros(len(starts), np.int64)
        log_probs = np.zeros(len(starts))
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        for step, count in enumerate(active_counts.tolist()):
            transitions = states[:count] * _NUM_SYMBOLS + data[starts[:count] + step]
            log_probs[:count] += self.log_chances.take(transitions)
            states[:count] = self.successors.take(transitions)
        log_probs[longest_first] = log_probs + self.log_chances[states, _END_SYMBOL]
        return log_probs


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    children: dict[int, "_State"] = field(default_factory=dict)


def infer_automaton(
    strings: Iterable[bytes], alphabet: bytes, significance: float = 0.05
) -> Automaton:
    """Fit an automaton to ``strings``, giving every string over ``alphabet`` nonzero probability.

    A lower ``significance`` merges more states. With empty input, all symbols are equally likely.
    """
    tolerance = math.sqrt(math.log(2 / significance) / 2)
    states = [_build_prefix_tree(strings)]
    while frontier := [
        (state, symbol)
        for state in states
        for symbol, child in state.children.items()
        if child not in states
    ]:
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        state = parent.children[symbol]
        compatible = [
            target for target in states if _are_compatible(target, state, tolerance)
        ]
        if compatible:
            parent.children[symbol] = max(
                compatible, key=lambda target: _merge_log_likelihood(target, state)
            )
            _merge_states(parent.children[symbol], state)
        else:
            states.append(state)
    return _build_smoothed_automaton(states, alphabet)


def _build_prefix_tree(strings: Iterable[bytes]) -> _State:
    root = _State()
    for string in sorted(strings):
        state = root
        for symbol in string:
            state.counts[symbol] += 1
            state = state.children.setdefault(symbol, _State())
        state.counts[_END_SYMBOL] += 1
    return root


def _are_compatible(target: _State, source: _State, tolerance: float) -> bool:
    """Check that no symbol frequency differs significantly, here or along any shared path."""
    stack = [(target, source)]
    while stack:
        left, right = stack.pop()
        m, n = left.counts.total(), right.counts.total()
        bound = tolerance * (m**-0.5 + n**-0.5)
        if bound >= 1:
            continue
        symbols = left.counts.keys() | right.counts.keys()
        if any(
            abs(left.counts[sym] / m - right.counts[sym] / n) > bound for sym in symbols
        ):
            return False
        common_symbols = left.children.keys() & right.children.keys()
        stack += [(left.children[sym], right.children[sym]) for sym in common_symbols]
    return True


def _merge_log_likelihood(target: _State, source: _State) -> float:
    """Score a merge by the log-likelihood of reaching ``target`` and emitting ``source``'s symbols.

    Assumes that ``source`` has few observations.
    """
    total = target.counts.total() + 1
    probs = {
        sym: (target.counts[sym] + 1 / _NUM_SYMBOLS) / total for sym in source.counts
    }
    return math.log(total) + sum(
        n * math.log(probs[sym]) for sym, n in source.counts.items()
    )


def _merge_states(target_root: _State, source_root: _State) -> None:
    """Merge the subtree at ``source_root`` into ``target_root``, summing the counts."""
    stack = [(target_root, source_root)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if target.children.setdefault(symbol, child) is not child:
                stack.append((target.children[symbol], child))


def _build_smoothed_automaton(states: list[_State], alphabet: bytes) -> Automaton:
    """Build a smoothed automaton whose unseen transitions lead to a unigram backoff state."""
    counts = np.zeros((len(states) + 1, _NUM_SYMBOLS))
    successors = np.full(counts.shape, len(states))
    for index, state in enumerate(states):
        counts[index, list(state.counts)] = list(state.counts.values())
        successors[index, list(state.children)] = list(
            map(states.index, state.children.values())
        )
    unigrams = counts.sum(axis=0)
    unigrams[[_END_SYMBOL, *alphabet]] += 1 / len(alphabet)
    # As in Witten-Bell smoothing, states with more distinct symbols get more backoff weight.
    counts += (
        np.count_nonzero(counts, axis=1, keepdims=True).clip(1)
        * unigrams
        / unigrams.sum()
    )
    with np.errstate(divide="ignore"):
        return Automaton(np.log(counts / counts.sum(axis=1, keepdims=True)), successors)
