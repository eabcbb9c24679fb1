"""Byte-pair encoding (BPE) as a lazily determinised finite-state transducer.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, merged in isolation, encodes to
that same pair. A nondeterministic transducer can therefore propose token boundaries and validate each against the
previous token. A deterministic state is the set of remaining candidate segmentations, together with the pending bytes
on which they differ. Tokens common to all candidates are emitted, with a lookahead bounded by the vocabulary and
independent of the input length (Berglund and van der Merwe, 2023).

Precomputing every state is infeasible, so each transition is computed on first use and cached.
"""

import math
from itertools import pairwise

MAX_TRANSITIONS = 300_000

_END_SYMBOL = 256  # The input symbol after the last byte of a piece.
_NUM_SYMBOLS = 257

Cuts = tuple[
    int, ...
]  # A candidate segmentation: 0, then the end offset of each complete token in the pending bytes.
Step = tuple[
    float, bytes, bytes
]  # The rank of a token's next merge, and its first and last part before that merge.


class MergeTransducer:
    """Encodes pieces of text using ``ranks``. Lower ranks merge first, and a token's rank is also its id."""

    def __init__(self, ranks: dict[bytes, int], max_transitions: int = MAX_TRANSITIONS):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary must have a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._unfinished = {
            token[:length] for token in ranks for length in range(1, len(token))
        }
        self._histories: dict[bytes, tuple[Step, ...]] = {}
        self._transitions: dict[int, tuple[int, tuple[int, ...]]] = {}
        self._forget()

    def encode(self, piece: bytes) -> list[int]:
        """Return the token ids of one piece. A piece that is in the vocabulary encodes to that single token."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        get_transition = self._transitions.get
        ids = []
        state = 0
        for symbol in (*piece, _END_SYMBOL):
            state, emitted_ids = get_transition(state + symbol) or self._determinise(
                state, symbol
            )
            ids += emitted_ids
        return ids

    @property
    def lookahead(self) -> int:
        """The maximum number of pending bytes in any cached state."""
        return max(map(len, self._numbers))

    def _forget(self) -> None:
        """Reset the cache to the start state.

        State ids are multiples of ``_NUM_SYMBOLS``, so ``state + symbol`` is a unique transition key.
        """
        self._transitions.clear()
        self._states: list[tuple[bytes, tuple[Cuts, ...]]] = [(b"", ((0,),))]
        self._numbers = {b"": 0}
        self._guess_sets: dict[tuple[Cuts, ...], tuple[Cuts, ...]] = {}

    def _determinise(self, state: int, symbol: int) -> tuple[int, tuple[int, ...]]:
        """Compute one transition. A state's last candidate is the one with a token boundary after its last byte."""
        pending, candidates = self._states[state // _NUM_SYMBOLS]
        if symbol == _END_SYMBOL:
            candidates = candidates[-1:]
        else:
            pending += bytes([symbol])
            completed_cuts = next(
                cuts for cuts in candidates if self._ends_a_token(pending, cuts)
            )
            candidates = [
                cuts for cuts in candidates if pending[cuts[-1] :] in self._unfinished
            ]
            candidates.append((*completed_cuts, len(pending)))

        first, last, prefix_len = min(candidates), max(candidates), 1
        while prefix_len < len(first) and first[prefix_len] == last[prefix_len]:
            prefix_len += 1
        emitted_ids = tuple(
            self._ranks[pending[start:end]]
            for start, end in pairwise(first[:prefix_len])
        )
        consumed_bytes = first[prefix_len - 1]

        is_cache_full = len(self._transitions) >= self._max_transitions
        if is_cache_full:
            self._forget()
        pending = pending[consumed_bytes:]
        if pending not in self._numbers:
            remaining = tuple(
                tuple(cut - consumed_bytes for cut in cuts[prefix_len - 1 :])
                for cuts in candidates
            )
            self._numbers[pending] = len(self._states) * _NUM_SYMBOLS
            self._states.append(
                (pending, self._guess_sets.setdefault(remaining, remaining))
            )
        transition = self._numbers[pending], emitted_ids
        if not is_cache_full:
            self._transitions[state + symbol] = transition
        return transition

    def _ends_a_token(self, pending: bytes, cuts: Cuts) -> bool:
        token = pending[cuts[-1] :]
        if token not in self._ranks or not self._history(token):
            return False
        return len(cuts) == 1 or self._stay_apart(pending[cuts[-2] : cuts[-1]], token)

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Return whether two adjacent tokens form without a merge across their boundary ever taking priority."""
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (left_rank, _, left_suffix), (right_rank, right_prefix, _) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_rank = self._ranks.get(left_suffix + right_prefix, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_rank, _, left_suffix = next(left_steps)
            else:
                right_rank, right_prefix, _ = next(right_steps)

    def _history(self, token: bytes) -> tuple[Step, ...]:
        """Return the merge steps that build a token from its bytes, or an empty tuple if merging doesn't produce it."""
        if token not in self._histories:
            parts = [bytes([byte]) for byte in token]
            steps = []
            rank = 0
            while rank < math.inf:
                merges = (
                    (self._ranks.get(a + b, math.inf), index)
                    for index, (a, b) in enumerate(pairwise(parts))
                )
                rank, index = min(merges, default=(math.inf, 0))
                steps.append((rank, parts[0], parts[-1]))
                if rank < math.inf:
                    parts[index : index + 2] = [parts[index] + parts[index + 1]]
            self._histories[token] = tuple(steps) if len(parts) == 1 else ()
        return self._histories[token]
