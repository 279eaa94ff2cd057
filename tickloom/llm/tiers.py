"""Sequence packing of documents into context windows of several sizes, using only document lengths."""

import math
from bisect import bisect_right, insort
from collections.abc import Sequence
from typing import NamedTuple


class Piece(NamedTuple):
    """A span of `length` tokens at offset `start` in the document with index `doc`. Pieces sort by length."""

    length: int
    doc: int
    start: int


PackedSequence = list[Piece]


def pack_tiers(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[PackedSequence]]:
    """Pack documents into windows for each of the ascending `tiers`. Only the last window created can be partial.

    Tiers are packed from longest to shortest. Each window starts with the tier's longest pending piece and
    is filled by best fit from the same and shorter tiers until no whole piece fits. Any remaining space is
    filled with a prefix of the shortest piece, since splitting that piece loses the least context.
    """
    pending = sorted(_split_into_pieces(lengths, tiers[-1]))
    windows: dict[int, list[PackedSequence]] = {}
    for tier_size, lower_tier_size in reversed(list(zip(tiers, [0, *tiers]))):
        windows[tier_size] = []
        while pending and pending[-1].length > lower_tier_size:
            windows[tier_size].append(_fill_gap(pending, tier_size))
    return windows


def balance_steps(
    windows: list[PackedSequence], windows_per_step: int
) -> list[list[PackedSequence]]:
    """Group one tier's windows into training steps of equal size and similar attention cost.

    The attention cost of a piece is its length squared. Windows are assigned in snake order by descending
    cost. Any leftover windows form a smaller final step.
    """
    n_steps = len(windows) // windows_per_step
    full_step_windows = windows[: n_steps * windows_per_step]
    remainder = windows[n_steps * windows_per_step :]
    steps: list[list[PackedSequence]] = [[] for _ in range(n_steps)]
    for rank, window in enumerate(
        sorted(full_step_windows, key=attention_cost, reverse=True)
    ):
        round_index, step_index = divmod(rank, n_steps)
        steps[~step_index if round_index % 2 else step_index].append(window)
    return [*steps, remainder] if remainder else steps


def attention_cost(window: PackedSequence) -> int:
    return sum(piece.length**2 for piece in window)


def _split_into_pieces(lengths: Sequence[int], max_length: int) -> list[Piece]:
    """Split only documents longer than `max_length`. Each piece belongs to the shortest tier it fits in."""
    return [
        Piece(min(max_length, length - start), doc_index, start)
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, max_length)
    ]


def _fill_gap(pending: list[Piece], capacity: int) -> PackedSequence:
    window = []
    while capacity and pending:
        n_fitting = bisect_right(pending, (capacity, math.inf))
        piece = pending.pop(max(n_fitting - 1, 0))
        if piece.length > capacity:
            insort(
                pending,
                Piece(piece.length - capacity, piece.doc, piece.start + capacity),
            )
            piece = piece._replace(length=capacity)
        window.append(piece)
        capacity -= piece.length
    return window
