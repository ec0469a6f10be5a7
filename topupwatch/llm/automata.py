"""Probabilistic automata inferred from example strings by state merging.

The examples form a prefix tree whose edges are character classes: lowercase, uppercase, digits, and one
class for each other character. Starting from the root, a state is merged into an earlier one if a
Hoeffding test cannot distinguish their suffix distributions (Carrasco and Oncina, "Learning stochastic
regular grammars by means of a state merging method", 1994). States count individual characters, so a
fixed prefix keeps its own states while a random body collapses into a loop.
"""

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

END_SYMBOL = 128

_CHARACTER_CLASSES = {
    character: members[0]
    for members in (
        string.ascii_lowercase.encode(),
        string.ascii_uppercase.encode(),
        string.digits.encode(),
    )
    for character in members
}
# The log-probability of every character that follows an undefined transition.
_OFF_FORMAT_LOG_PROB = -10.0


@dataclass(frozen=True)
class Automaton:
    """Transition and log-probability tables indexed by state and ASCII code or :data:`END_SYMBOL`.

    State 0 is the start state, and the last state is the dead state.
    """

    successor: np.ndarray
    log_probability: np.ndarray
    lengths: range

    def log_likelihoods(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood of each ASCII byte range, or ``-inf`` if its length is outside ``lengths``."""
        has_valid_length = (ends - starts >= self.lengths.start) & (
            ends - starts < self.lengths.stop
        )
        totals = np.where(has_valid_length, 0.0, -np.inf)
        states = np.zeros(len(starts), np.int64)
        active, step = np.flatnonzero(has_valid_length), 0
        while len(active := active[starts[active] + step < ends[active]]):
            flat_indices = (
                states[active] * (END_SYMBOL + 1) + data[starts[active] + step]
            )
            totals[active] += self.log_probability.take(flat_indices)
            states[active] = self.successor.take(flat_indices)
            step += 1
        return totals + self.log_probability[states, END_SYMBOL]


@dataclass(eq=False)
class _State:
    visits: int = 0
    symbols: Counter = field(default_factory=Counter)
    children: dict[int, "_State"] = field(default_factory=dict)


def infer_automaton(examples: Sequence[str], significance: float = 0.05) -> Automaton:
    """Infer an automaton from one or more ASCII strings. A higher ``significance`` merges fewer states."""
    root = _build_prefix_tree(examples)
    tolerance = math.sqrt(math.log(2 / significance) / 2)
    states = [root]
    while frontier := [
        (state, edge)
        for state in states
        for edge, child in state.children.items()
        if child not in states
    ]:
        parent, edge = max(
            frontier, key=lambda entry: entry[0].children[entry[1]].visits
        )
        state = parent.children[edge]
        candidates = sorted(states, key=lambda other: _state_distance(other, state))
        if target := next(
            (other for other in candidates if _are_compatible(other, state, tolerance)),
            None,
        ):
            parent.children[edge] = target
            _merge_subtree(target, state)
        else:
            states.append(state)
    return _build_automaton(
        states, range(min(map(len, examples)) // 2, 2 * max(map(len, examples)) + 1)
    )


def _get_character_class(symbol: int) -> int:
    return _CHARACTER_CLASSES.get(symbol, symbol)


def _build_prefix_tree(examples: Sequence[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in (*example.encode("ascii"), END_SYMBOL):
            state.visits += 1
            state.symbols[symbol] += 1
            if symbol != END_SYMBOL:
                state = state.children.setdefault(
                    _get_character_class(symbol), _State()
                )
    return root


def _state_distance(target: _State, source: _State) -> float:
    """Return the negative log-likelihood of the symbols in ``source`` under the distribution of ``target``."""
    return -sum(
        count * math.log(target.symbols[symbol] / target.visits + 1e-4)
        for symbol, count in source.symbols.items()
    )


def _are_compatible(target: _State, source: _State, tolerance: float) -> bool:
    """Return whether all symbol and class frequencies following the two states agree within the Hoeffding bound."""
    stack = [(target, source)]
    while stack:
        left, right = stack.pop()
        bound = tolerance * (left.visits**-0.5 + right.visits**-0.5)
        if bound >= 1:
            continue
        diff_by_class = Counter()
        for symbol in left.symbols.keys() | right.symbols.keys():
            diff = (
                left.symbols[symbol] / left.visits
                - right.symbols[symbol] / right.visits
            )
            diff_by_class[_get_character_class(symbol)] += diff
            if abs(diff) > bound:
                return False
        if any(abs(diff) > bound for diff in diff_by_class.values()):
            return False
        stack += [
            (left.children[edge], child)
            for edge, child in right.children.items()
            if edge in left.children
        ]
    return True


def _merge_subtree(target_root: _State, source_root: _State) -> None:
    """Merge the subtree at ``source_root`` into the states reached by the same edges from ``target_root``."""
    stack = [(target_root, source_root)]
    while stack:
        target, source = stack.pop()
        target.visits += source.visits
        target.symbols.update(source.symbols)
        for edge, child in source.children.items():
            if edge in target.children:
                stack.append((target.children[edge], child))
            else:
                target.children[edge] = child


def _build_automaton(states: list[_State], lengths: range) -> Automaton:
    """Convert counts to probabilities, with Witten-Bell smoothing towards the format's unigram distribution."""
    state_ids = {state: state_id for state_id, state in enumerate(states)}
    symbols = range(END_SYMBOL + 1)
    dead_state = len(states)
    successor = [
        [
            state_ids.get(state.children.get(_get_character_class(s)), dead_state)
            for s in symbols
        ]
        for state in states
    ]
    counts = np.array(
        [[state.symbols[symbol] for symbol in symbols] for state in states], np.float64
    )

    unigrams = counts.sum(axis=0)
    classes = np.array([_get_character_class(symbol) for symbol in symbols])
    unigrams += np.where(np.bincount(classes, unigrams)[classes] > 0, 1.0, 0.01)
    num_distinct = np.count_nonzero(counts, axis=1, keepdims=True)
    smoothed = (counts + num_distinct * unigrams / unigrams.sum()) / (
        counts.sum(axis=1, keepdims=True) + num_distinct
    )
    return Automaton(
        np.array([*successor, [dead_state] * len(symbols)]),
        np.vstack([np.log(smoothed), np.full(len(symbols), _OFF_FORMAT_LOG_PROB)]),
        lengths,
    )
