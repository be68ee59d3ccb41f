"""Streaming Viterbi segmentation of text into subword pieces.

For each position since the last commit, the traceback buffer holds the last piece of the best path to it. That
piece's length is the backpointer. Only the paths to the last N positions survive, where N is the maximum piece
length, since no later piece can start further back. Everything before the position where these paths converge is
final, so it is committed and dropped from the buffer.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Callable, Hashable, Iterator, Mapping
from functools import partial
from math import inf
from sys import intern

_MAX_REMEMBERED = 500_000
_UNKNOWN_PENALTY = 10.0


class _LazyTable(dict):
    """A dict that computes and caches missing entries on first access."""

    __slots__ = ("_compute",)

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key: Hashable) -> object:
        return self.setdefault(key, self._compute(key))


class PieceSearch(ABC):
    """Base class for Viterbi search over the pieces in ``scores``. An out-of-vocabulary character is its own piece.

    Each automaton state represents the longest suffix of the input so far that is a prefix of some piece. It maps
    the next character to the next state and the candidates: the pieces that end at that character, longest first.
    """

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._longest = max(map(len, scores), default=1)
        self._beginnings = {
            piece[:length] for piece in scores for length in range(len(piece) + 1)
        }
        self._states = _LazyTable(
            lambda suffix: _LazyTable(partial(self._step, suffix))
        )
        self._arrivals = _LazyTable(
            lambda suffix: (self._states[suffix], self._candidates(suffix))
        )
        self._n_remembered = 0

    def commits(self, text: str) -> Iterator[list[str]]:
        """Yield the pieces of the best path in chunks, as soon as a window of further input makes them final."""
        window = self._longest
        state = self._states[""]
        traceback = [""]
        path_scores = deque([0.0], window)
        for start in range(0, len(text), window):
            if start:
                yield _commit(traceback, _find_convergence_point(traceback, window))
            state = self._extend(
                state, traceback, path_scores, text[start : start + window]
            )
        yield _commit(traceback, len(traceback) - 1)

    def _step(self, suffix: str, char: str) -> tuple[_LazyTable, tuple]:
        self._make_room()
        for start in range(len(suffix) + 1):
            if (next_suffix := suffix[start:] + char) in self._beginnings:
                return self._arrivals[next_suffix]
        return self._states[""], self._candidates(char)

    def _candidates(self, suffix: str) -> tuple[tuple[str, int, object], ...]:
        """Return (piece, negative start offset in the traceback buffer, cost) for each piece that ends ``suffix``."""
        pieces = (intern(suffix[start:]) for start in range(len(suffix)))
        return tuple(
            (p, -len(p), self._cost(p))
            for p in pieces
            if p in self._scores or len(p) == 1
        )

    def _make_room(self) -> None:
        """Count a new cache entry, and clear the caches once the size limit is exceeded."""
        self._n_remembered += 1
        if self._n_remembered > _MAX_REMEMBERED:
            self._n_remembered = 0
            for cache in self._tables():
                cache.clear()

    def _tables(self) -> list[_LazyTable]:
        return list(self._states.values())

    @abstractmethod
    def _cost(self, piece: str) -> object:
        """Return the data that :meth:`_extend` uses to evaluate a candidate piece."""

    @abstractmethod
    def _extend(
        self,
        state: _LazyTable,
        traceback: list[str],
        path_scores: deque[float],
        chars: str,
    ) -> _LazyTable:
        """Append the best piece ending at each character to ``traceback``, and return the resulting state."""


class UnigramSearch(PieceSearch):
    """Finds the path with the highest total score. Ties are broken in favour of the longer last piece."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        super().__init__(scores)
        self._unknown = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY

    def _cost(self, piece: str) -> float:
        return self._scores.get(piece, self._unknown)

    def _extend(
        self,
        state: _LazyTable,
        traceback: list[str],
        path_scores: deque[float],
        chars: str,
    ) -> _LazyTable:
        for char in chars:
            state, candidates = state[char]
            total, _, piece = max(
                [
                    (path_scores[offset] + score, -offset, piece)
                    for piece, offset, score in candidates
                ]
            )
            traceback.append(piece)
            path_scores.append(total)
        return state


class MergeSearch(PieceSearch):
    """Finds the path that byte-pair encoding (BPE) produces. BPE scores are merge priorities and are not additive.

    This is the only path on which every adjacent pair of pieces, encoded in isolation, yields the same two pieces
    (Berglund and van der Merwe, 2023). A transition therefore has zero cost if this holds and is forbidden otherwise.
    """

    def __init__(self, scores: Mapping[str, float]) -> None:
        super().__init__(scores)
        self._predecessors = _LazyTable(
            lambda right: _LazyTable(partial(self._survive_merging, right=right))
        )
        self._histories = _LazyTable(self._history)

    def _cost(self, piece: str) -> _LazyTable | None:
        # Exactly one candidate is valid, so the last one, a single character, needs no check.
        return self._predecessors[piece] if len(piece) > 1 else None

    def _extend(
        self,
        state: _LazyTable,
        traceback: list[str],
        path_scores: deque[float],
        chars: str,
    ) -> _LazyTable:
        for char in chars:
            state, candidates = state[char]
            for piece, offset, can_follow in candidates:
                if can_follow is None or can_follow[traceback[offset]]:
                    traceback.append(piece)
                    break
        return state

    def _tables(self) -> list[_LazyTable]:
        return [*super()._tables(), *self._predecessors.values(), self._histories]

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each step of running BPE on the piece alone."""
        symbols, steps = list(piece), []
        while True:
            pairs = enumerate(map(str.__add__, symbols, symbols[1:]))
            merges = [
                (-self._scores[pair], position)
                for position, pair in pairs
                if pair in self._scores
            ]
            rank, position = min(merges, default=(inf, None))
            steps.append((symbols[0], symbols[-1], -rank))
            if not merges:
                return steps
            symbols[position] += symbols.pop(position + 1)

    def _survive_merging(self, left: str, right: str) -> bool:
        """Return whether BPE encodes ``left + right`` as the same two pieces.

        Replays both merge histories by score, leftmost first on ties, and checks for a merge across the boundary.
        """
        self._make_room()
        is_fully_merged = self._histories[right][-1][0] == right
        if not (left and is_fully_merged):
            return is_fully_merged
        left_steps = iter(self._histories[left])
        right_steps = iter(self._histories[right])
        (_, left_symbol, left_score), (right_symbol, _, right_score) = next(
            left_steps
        ), next(right_steps)
        while (
            not left_score
            < self._scores.get(left_symbol + right_symbol, -inf)
            >= right_score
        ):
            if right_score > left_score:
                right_symbol, _, right_score = next(right_steps)
            elif left_score > -inf:
                _, left_symbol, left_score = next(left_steps)
            else:
                return True
        return False


def _find_convergence_point(traceback: list[str], window: int) -> int:
    """Return the latest position shared by the best paths to all of the last ``window`` positions."""
    frontier = set(range(len(traceback) - window, len(traceback)))
    while len(frontier) > 1:
        end = max(frontier)
        frontier.remove(end)
        frontier.add(end - len(traceback[end]))
    return frontier.pop()


def _commit(traceback: list[str], position: int) -> list[str]:
    """Return the pieces on the best path to ``position``, and trim ``traceback`` in place to start there."""
    pieces, end = [], position
    while end:
        pieces.append(piece := traceback[end])
        end -= len(piece)
    del traceback[:position]
    return pieces[::-1]
