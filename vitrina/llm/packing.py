"""Pack pieces of text into as few sequences of a fixed length as possible.

Which pieces share a sequence depends on their lengths alone, and there are
no more lengths than tokens in a sequence.  So a histogram of lengths, at
most ``capacity`` rows however large the corpus, goes to the driver, which
plans the sequences by bin completion: take the longest piece left, search
the undominated ways to fill the room beside it, and repeat the best one as
often as the counts allow.  Spark then deals the pieces to the planned
places, each by its length and its number among the pieces of that length.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.numbering import blocks_for, number_within

#: Steps of one search for a filling; the best-fit filling stands when they run out.
SEARCH_STEPS = 3_000
#: Sequences that may be packed anew together to save one, and the steps for trying.
REPACKED = 200
REPACK_STEPS = 200_000


class Filling(NamedTuple):
    """``times`` sequences that each hold pieces of these ``lengths``, longest first."""

    times: int
    lengths: tuple[int, ...]


def best_fit_filling(left: Counter, lengths: list[int], room: int) -> list[int]:
    """Fill ``room`` with the longest length that fits, again and again."""
    taken: list[int] = []
    used: Counter = Counter()
    at = bisect_right(lengths, room)
    while at:
        length = lengths[at - 1]
        if length <= room and used[length] < left[length]:
            taken.append(length)
            used[length] += 1
            room -= length
            at = bisect_right(lengths, room, 0, at)
        else:
            at -= 1
    return taken


def complete(left: Counter, lengths: list[int], room: int) -> list[int]:
    """The filling of ``room`` with the least waste that the search finds.

    Branch and bound over fillings with lengths in falling order, starting
    from the best-fit filling as incumbent.  A branch is cut when even all
    the pieces it may still take leave as much waste as the incumbent.  Of
    equal fillings the first found stands: it uses the longest pieces,
    which dominates the same room filled with several shorter ones.
    """
    best = best_fit_filling(left, lengths, room)
    waste = room - sum(best)
    if not waste or not best:
        return best
    sums = [0]
    for length in lengths[: bisect_right(lengths, room)]:
        sums.append(sums[-1] + length * left[length])
    steps, taken = 0, []
    # Each entry: room left, lengths below this index may be tried next, how many pieces are taken.
    stack = [(room, len(sums) - 1, 0)]
    while stack and waste and steps < SEARCH_STEPS:
        steps += 1
        free, below, depth = stack.pop()
        del taken[depth:]
        below = min(below, bisect_right(lengths, free))
        if not below or free - sums[below] >= waste:
            continue
        length = lengths[below - 1]
        stack.append((free, below - 1, depth))
        if taken.count(length) < left[length]:
            taken.append(length)
            free -= length
            if free < waste:
                best, waste = list(taken), free
            stack.append((free, below, depth + 1))
    return best


def fillings(left: Counter, room: int, waste: int, steps: Iterator[int]) -> Iterator[list[int]]:
    """Ways to fill ``room`` with at most ``waste`` to spare and no piece left that would fit, longest first."""
    lengths = sorted((length for length, n in left.items() if n and length <= room), reverse=True)
    rest = [0]
    for length in reversed(lengths):
        rest.append(rest[-1] + length * left[length])
    rest.reverse()

    def extend(at: int, free: int, skipped: int) -> Iterator[list[int]]:
        # ``skipped`` is the shortest length of which a piece was left out.
        if next(steps, None) is None or free - rest[at] > waste:
            return
        if at == len(lengths):
            if free < skipped:
                yield []
            return
        length = lengths[at]
        most = min(left[length], free // length)
        for n in range(most, -1, -1):
            for more in extend(at + 1, free - n * length, length if n < left[length] else skipped):
                yield [length] * n + more

    return extend(0, room, room + 1)


def repack(left: Counter, sequences: int, capacity: int, steps: Iterator[int]) -> list[tuple[int, ...]] | None:
    """All pieces in ``left`` in at most ``sequences`` sequences, or None if the search finds no way.

    Bin completion with backtracking: each way to fill a sequence around
    the longest piece is followed by a search for the others, as long as
    the waste so far leaves enough room for all pieces.
    """
    left = +left
    if not left:
        return []
    waste = sequences * capacity - sum(length * n for length, n in left.items())
    if waste < 0:
        return None
    longest = max(left)
    others = left - Counter([longest])
    for filling in fillings(others, capacity - longest, waste, steps):
        found = repack(others - Counter(filling), sequences - 1, capacity, steps)
        if found is not None:
            return [(longest, *filling), *found]
    return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Fillings that together use each length exactly ``counts[length]`` times.

    Where the sequences planned last, which waste most, leave room enough
    to save one of them, their pieces are packed anew.
    """
    plan = fill_in_turn(counts, capacity)
    last: list[tuple[int, ...]] = []
    while plan and len(last) + plan[-1].times <= REPACKED:
        filling = plan.pop()
        last += [filling.lengths] * filling.times
    pieces = Counter(length for lengths in last for length in lengths)
    while len(last) > -(-sum(pieces.elements()) // capacity):
        fewer = repack(pieces, len(last) - 1, capacity, iter(range(REPACK_STEPS)))
        if fewer is None:
            break
        last = fewer
    return plan + [Filling(times, lengths) for lengths, times in Counter(last).items()]


def fill_in_turn(counts: dict[int, int], capacity: int) -> list[Filling]:
    """A plan made in one pass: the longest piece left, with the best filling beside it."""
    left = Counter({length: n for length, n in counts.items() if n})
    lengths = sorted(left)
    plan = []
    while lengths:
        longest = lengths[-1]
        left[longest] -= 1
        chosen = Counter([longest, *complete(left, lengths, capacity - longest)])
        left[longest] += 1
        times = min(left[length] // n for length, n in chosen.items())
        for length, n in chosen.items():
            left[length] -= times * n
            if not left[length]:
                del lengths[bisect_left(lengths, length)]
        plan.append(Filling(times, tuple(sorted(chosen.elements(), reverse=True))))
    return plan


def places(plan: list[Filling]) -> dict[int, np.ndarray]:
    """By length, runs of places: first number, pieces a sequence, first sequence, first offset."""
    runs: dict[int, list] = {}
    dealt: Counter = Counter()
    sequence = 0
    for times, lengths in plan:
        offset = 0
        for length, n in sorted(Counter(lengths).items(), reverse=True):
            runs.setdefault(length, []).append((dealt[length], n, sequence, offset))
            dealt[length] += times * n
            offset += n * length
        sequence += times
    return {length: np.array(r, np.int64) for length, r in runs.items()}


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence of ``capacity`` tokens.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to
    ``capacity``) and is read three times, so pass a stored table.  Within
    a sequence the offsets have no gaps.  Every row gets a place, repeated
    rows as well; an empty table gives no rows.  Other columns are kept,
    save ``sequence_id`` and ``offset``, which are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if any(not 1 <= length <= capacity for length in counts):
        raise ValueError(f"piece lengths must be from 1 to {capacity}")
    runs = pieces.sparkSession.sparkContext.broadcast(places(plan_sequences(counts, capacity)))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sequence, offset = np.zeros((2, len(rows)), np.int64)
            for length, at in rows.groupby("length").indices.items():
                first, n, first_sequence, first_offset = runs.value[length].T
                number = rows["_number"].to_numpy()[at]
                run = np.searchsorted(first, number, side="right") - 1
                turn, beside = np.divmod(number - first[run], n[run])
                sequence[at] = first_sequence[run] + turn
                offset[at] = first_offset[run] + beside * length
            yield rows.drop(columns="_number").assign(sequence_id=sequence, offset=offset)

    keyed = pieces.withColumn("_key", F.struct("doc_id", "piece"))
    numbered = number_within(keyed, "length", "_key", "_number", blocks_for(sum(counts.values()))).drop("_key")
    kept = [f for f in numbered.schema if f.name != "_number"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return numbered.mapInPandas(place, f"{schema}, sequence_id long, offset long")
