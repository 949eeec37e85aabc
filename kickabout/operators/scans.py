"""``mapInArrow`` functions for sequential algorithms that have no set-based equivalent.

Spark partitions and sorts their input, and the calling operators bound its size.
"""

import sys
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_LEASE_COLUMNS = (
    "seq",
    "until",
    "match_id",
    "player_id",
    "start_time",
    "places",
    "room",
)

# Sentinel for null: a lease that never expires, or a match with unlimited capacity.
_UNBOUNDED = 2**63 - 1


class _PlayerSchedule:
    """Tracks a player's confirmed and tentative start times, each with its expiry seq."""

    def __init__(self, gap: int):
        self._gap = gap
        self._slots = defaultdict(dict)

    def hold(self, start: int, until: int, confirmed: bool) -> None:
        slot = self._slots[start // self._gap]
        slot[start, confirmed] = max(until, slot.get((start, confirmed), until))

    def clashes(self, start: int, seq: int) -> bool | None:
        has_clash, slot_index = False, start // self._gap
        for slot in filter(
            None, map(self._slots.get, (slot_index, slot_index - 1, slot_index + 1))
        ):
            for (other_start, confirmed), until in list(slot.items()):
                if until < seq:
                    del slot[other_start, confirmed]
                elif abs(other_start - start) <= self._gap:
                    if confirmed:
                        return True
                    has_clash = None
        return has_clash


class _MatchOccupancy:
    """Tracks lower and upper bounds on the number of places taken in a match."""

    def __init__(self):
        self._least = self._most = 0
        self._endings = []

    def hold(self, places: int, until: int, confirmed: bool) -> None:
        self._least += places * confirmed
        self._most += places
        heappush(self._endings, (until, places, confirmed))

    def is_full(self, limit: int, seq: int) -> bool | None:
        while self._endings and self._endings[0][0] < seq:
            _, places, confirmed = heappop(self._endings)
            self._least -= places * confirmed
            self._most -= places
        if self._least >= limit:
            return True
        return False if self._most < limit else None


def resolve_flags(
    batches: Batches, *, gap: int | None, capacity: bool, key: str | None
) -> Batches:
    """Resolve the null ``clash`` and ``full`` flags of leases sorted by ``key`` and seq.

    Checks for schedule clashes if ``gap`` (in microseconds) is given, and for full matches if
    ``capacity`` is set. A lease with a null flag is tentative, and any flag that depends on a
    tentative lease remains null.
    """
    schedules = defaultdict(lambda: _PlayerSchedule(gap))
    occupancy = defaultdict(_MatchOccupancy)
    current_group = None
    for batch in batches:
        clash, full = (
            batch[flag].to_numpy(False).tolist() for flag in ("clash", "full")
        )
        rows = zip(
            *(_to_int_list(batch[name]) for name in (key or "seq", *_LEASE_COLUMNS))
        )
        for i, (
            group,
            seq,
            until,
            match_id,
            player_id,
            start,
            places,
            limit,
        ) in enumerate(rows):
            if key and group != current_group:
                current_group = group
                schedules.clear()
                occupancy.clear()
            if gap and clash[i] is None:
                clash[i] = schedules[player_id].clashes(start, seq)
            if capacity and full[i] is None and not clash[i]:
                full[i] = occupancy[match_id].is_full(limit, seq)
            if clash[i] or full[i]:
                continue
            confirmed = clash[i] is False and full[i] is False
            if gap:
                schedules[player_id].hold(start, until, confirmed)
            if capacity and limit != _UNBOUNDED:
                occupancy[match_id].hold(places, until, confirmed)
        yield _with_flags(batch, clash=clash, full=full)


def claim_values(batches: Batches, columns: Sequence[str]) -> Batches:
    """Accept each row in order unless it duplicates an accepted row in any of ``columns``.

    Input must be sorted by ``_group``. Groups share no values, so state is reset for each group.
    """
    current_group, seen = None, set()
    for batch in batches:
        accepted = []
        for group, *values in zip(
            *(batch[name].to_pylist() for name in ("_group", *columns))
        ):
            if group != current_group:
                current_group, seen = group, set()
            row_keys = [entry for entry in enumerate(values) if entry[1] is not None]
            accepted.append(seen.isdisjoint(row_keys))
            if accepted[-1]:
                seen.update(row_keys)
        yield _with_flags(batch, accepted=accepted)


def walk_outwards(batches: Batches) -> Batches:
    """Compute hop counts by BFS over (source, target) edges. A null source denotes the root."""
    adjacency = defaultdict(list)
    for batch in batches:
        for source, target in zip(
            batch["source"].to_pylist(), batch["target"].to_pylist()
        ):
            adjacency[source].append(target)
    hops, queue = {}, deque([(None, 0)])
    while queue:
        node, distance = queue.popleft()
        for neighbour in adjacency[node]:
            if neighbour not in hops:
                hops[neighbour] = distance + 1
                queue.append((neighbour, distance + 1))
    yield pa.record_batch(
        [pa.array(hops.keys(), pa.int64()), pa.array(hops.values(), pa.int32())],
        ["node", "hops"],
    )


def merge_linked(batches: Batches) -> Batches:
    """Label the connected components of (a, b) edges using union-find."""
    parents = {}

    def find_root(node: int) -> int:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parents[find_root(a)] = find_root(b)
    roots = [find_root(node) for node in parents]
    yield pa.record_batch(
        [pa.array(parents.keys(), pa.int64()), pa.array(roots, pa.int64())],
        ["node", "label"],
    )


def _to_int_list(values: pa.Array) -> list[int]:
    return values.cast(pa.int64()).fill_null(_UNBOUNDED).to_numpy().tolist()


def _with_flags(batch: pa.RecordBatch, **flags: list[bool | None]) -> pa.RecordBatch:
    columns = dict(zip(batch.schema.names, batch.columns))
    return pa.record_batch(
        columns | {name: pa.array(flags[name], pa.bool_()) for name in flags}
    )
