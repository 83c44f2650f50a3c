"""T-occurrence search with DivideSkip (Li, Lu and Lu, ICDE 2008): find the ids present in at least T sorted lists."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from heapq import heapify, heappop, heappush

# The paper's estimate of the cost of a binary search probe relative to a merge step.
_PROBE_COST = 0.0085


def _merge_skip(
    posting_lists: Sequence[Sequence[int]],
    threshold: int,
    next_eligible: Callable[[int], int | None],
) -> Iterator[tuple[int, int]]:
    heap = [(ids[0], list_idx, 0) for list_idx, ids in enumerate(posting_lists)]
    heapify(heap)
    while len(heap) >= threshold:
        min_id = heap[0][0]
        target = next_eligible(min_id)
        if target is None:
            return
        popped = []
        while heap and heap[0][0] < max(target, min_id + 1):
            popped.append(heappop(heap))
        if target == min_id and len(popped) >= threshold:
            yield min_id, len(popped)
            target += 1
        elif target == min_id:
            # Once threshold - 1 lists are popped, no id below the top of the heap can reach the threshold.
            while len(popped) < threshold - 1:
                popped.append(heappop(heap))
            target = heap[0][0]
        for _, list_idx, pos in popped:
            pos = bisect_left(posting_lists[list_idx], target, pos)
            if pos < len(posting_lists[list_idx]):
                heappush(heap, (posting_lists[list_idx][pos], list_idx, pos))


def divide_skip(
    posting_lists: Sequence[Sequence[int]],
    threshold: int,
    next_eligible: Callable[[int], int | None] = int,
) -> Iterator[tuple[int, int]]:
    """Yield (id, count) in id order for ids in at least ``threshold`` of the non-empty, ascending ``posting_lists``.

    The short lists are merged with a heap, and each candidate that could still reach ``threshold`` is looked up in
    the long lists by binary search. ``next_eligible`` maps an id to the first eligible id at or after it, or to
    None to end the search; its return values may change between yields.
    """
    if len(posting_lists) < threshold:
        return
    by_length = sorted(posting_lists, key=len)
    n_long = min(
        threshold - 1,
        int(threshold / (_PROBE_COST * math.log2(len(by_length[-1])) + 1)),
    )
    short_lists = by_length[: len(posting_lists) - n_long]
    long_lists = by_length[len(posting_lists) - n_long :]
    for candidate, count in _merge_skip(short_lists, threshold - n_long, next_eligible):
        max_count = count + n_long
        for ids in long_lists:
            pos = bisect_left(ids, candidate)
            if pos == len(ids) or ids[pos] != candidate:
                max_count -= 1
                if max_count < threshold:
                    break
        else:
            yield candidate, max_count
