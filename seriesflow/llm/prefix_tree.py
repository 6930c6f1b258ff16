"""A compressed prefix tree for similarity search over globally ordered n-gram sets.

Sets with a common prefix share a path, and non-branching paths are compressed into one edge. A
search computes the probe's overlap with an edge once for all sets below it. It prunes a subtree
when that overlap, plus the shorter of the probe's remaining suffix and the longest branch, cannot
reach the threshold even for the subtree's smallest set. A count-only search also uses a lower
bound, and accepts a whole subtree if even its least similar set must reach the threshold.

Within a tile, each set is an integer bitset, with the first n-gram in the most significant bit.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np


@dataclass(frozen=True, slots=True)
class Member:
    """A set of `size` n-grams, where `bits` encodes those it may share with other sets."""

    node: int
    size: int
    bits: int


@dataclass(slots=True)
class _BranchNode:
    """A subtree covering the sorted members in `[first, stop)`, which share a bit prefix."""

    first: int
    stop: int
    edge: int = 0
    n_open_bits: int = 0
    children: tuple[_BranchNode, ...] = ()
    smallest_size: int = 0
    longest_rest: int = 0
    is_connected: bool = False
    largest_size: int = 0
    most_lacking: int = 0


class UnionFind:
    """A disjoint-set structure that tracks connected components."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def _root(self, node: int) -> int:
        parents = self._parents
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    def has(self, node: int, other: int) -> bool:
        """Return whether the two nodes are in the same component."""
        return self._root(node) == self._root(other)

    def add(self, node: int, other: int) -> None:
        """Merge the components of the two nodes."""
        self._parents[self._root(node)] = self._root(other)


def to_bitsets(
    grams: np.ndarray, frequencies: np.ndarray, offsets: np.ndarray
) -> list[int]:
    """Split `grams` at `offsets` into bitsets, with bits ordered by frequency and then by value.

    An n-gram that occurs in only one of these sets cannot add to any overlap, so it gets no bit.
    """
    _, first_indices, gram_ids, counts = np.unique(grams, True, True, True)
    shared = np.flatnonzero(counts > 1)
    bit_positions = np.full(len(counts), len(shared))
    bit_positions[shared[frequencies[first_indices[shared]].argsort(kind="stable")]] = (
        np.arange(len(shared))
    )

    def pack_bits(positions: np.ndarray) -> int:
        flags = np.zeros(len(shared) + 1, bool)
        flags[positions] = True
        return int.from_bytes(np.packbits(flags[:-1]).tobytes(), "big")

    return [
        pack_bits(positions)
        for positions in np.split(bit_positions[gram_ids], offsets[1:-1])
    ]


class PrefixTree:
    """A prefix tree of at least one member. `n_visits` counts the edges traversed by searches."""

    def __init__(self, members: Sequence[Member], threshold: Fraction) -> None:
        self.members = sorted(members, key=lambda member: (member.bits, member.size))
        self.n_visits = 0
        # overlap / (a + b - overlap) >= p / q holds if overlap * (p + q) >= (a + b) * p.
        self._weights = threshold.numerator + threshold.denominator, threshold.numerator
        bitsets = [member.bits for member in self.members]
        branches = [_BranchNode(0, len(bitsets), n_open_bits=bitsets[-1].bit_length())]
        for branch in branches:
            bitset = bitsets[branch.stop - 1]
            n_suffix_bits = (bitsets[branch.first] ^ bitset).bit_length()
            branch.edge = bitset & (1 << branch.n_open_bits) - (1 << n_suffix_bits)
            branch.n_open_bits = n_suffix_bits
            if n_suffix_bits:
                # Split the members at the first n-gram that only some of them contain.
                split = bisect_left(
                    bitsets,
                    bitset >> n_suffix_bits - 1 << n_suffix_bits - 1,
                    branch.first,
                    branch.stop,
                )
                spans = (branch.first, split), (split, branch.stop)
                branch.children = tuple(
                    _BranchNode(*span, n_open_bits=n_suffix_bits) for span in spans
                )
                branches.extend(branch.children)
        for branch in reversed(branches):
            first_size = self.members[branch.first].size
            branch.smallest_size = min(
                (c.smallest_size for c in branch.children), default=first_size
            )
            suffix_sizes = (
                child.edge.bit_count() + child.longest_rest for child in branch.children
            )
            branch.longest_rest = max(suffix_sizes, default=0)
            branch.is_connected = branch.stop - branch.first == 1
        self._root, self._forks = branches[0], branches

    def search(
        self, probe: Member, min_index: int = 0, components: UnionFind | None = None
    ) -> Iterator[tuple[Member, int]]:
        """Yield `(member, overlap)` for each member similar to `probe`, from `min_index` onward.

        If `components` is given, each match is recorded in it and subtrees already connected to
        the probe are skipped. This produces the same connected components from fewer pairs.
        """
        overlap_weight, size_weight = self._weights
        stack, expanded = [(self._root, 0)], []
        while stack:
            branch, overlap = stack.pop()
            if branch.stop <= min_index or (
                components and self._is_joined(branch, probe.node, components)
            ):
                continue
            self.n_visits += 1
            overlap += (probe.bits & branch.edge).bit_count()
            max_remaining = min(
                (probe.bits & (1 << branch.n_open_bits) - 1).bit_count(),
                branch.longest_rest,
            )
            if (overlap + max_remaining) * overlap_weight < (
                probe.size + branch.smallest_size
            ) * size_weight:
                continue
            expanded.append(branch)
            if branch.children:
                stack.extend((child, overlap) for child in branch.children)
                continue
            for member in self.members[max(branch.first, min_index) : branch.stop]:
                is_similar = (
                    overlap * overlap_weight >= (probe.size + member.size) * size_weight
                )
                if is_similar and not (
                    components and components.has(probe.node, member.node)
                ):
                    if components:
                        components.add(member.node, probe.node)
                    yield member, overlap
        for branch in reversed(expanded) if components else ():
            self._note_connection(branch, components)

    def _is_joined(self, branch: _BranchNode, node: int, components: UnionFind) -> bool:
        return branch.is_connected and components.has(
            node, self.members[branch.first].node
        )

    def _note_connection(self, branch: _BranchNode, components: UnionFind) -> None:
        node = self.members[branch.first].node
        if branch.children:
            branch.is_connected = all(
                self._is_joined(child, node, components) for child in branch.children
            )
        else:
            members = self.members[branch.first : branch.stop]
            branch.is_connected = all(
                components.has(node, member.node) for member in members
            )

    def join(
        self,
        probes: Sequence[Member],
        components: UnionFind | None = None,
        self_join: bool = True,
    ) -> Iterator[tuple[Member, Member, int]]:
        """Yield similar pairs and overlaps for `probes`, and within the tree if `self_join`."""
        for probe, min_index in self._probes(probes, self_join):
            for member, overlap in self.search(probe, min_index, components):
                yield probe, member, overlap

    def _probes(
        self, probes: Sequence[Member], self_join: bool
    ) -> list[tuple[Member, int]]:
        """Return each probe with its starting member index, so that each pair is compared once."""
        self_probes = ((member, i + 1) for i, member in enumerate(self.members))
        return [*((probe, 0) for probe in probes), *(self_probes if self_join else ())]


def _majority_bits(bitsets: Sequence[int]) -> int:
    """Return the bits that are set in more than half of `bitsets`."""
    n_bytes = (max(bitsets).bit_length() + 7) // 8
    counts = np.zeros(8 * n_bytes, np.int32)
    for bitset in bitsets:
        counts += np.unpackbits(
            np.frombuffer(bitset.to_bytes(n_bytes, "big"), np.uint8)
        )
    return int.from_bytes(np.packbits(2 * counts > len(bitsets)).tobytes(), "big")


class CountingTree(PrefixTree):
    """A prefix tree that counts similar pairs without enumerating them.

    The core is the set of n-grams present in most members. A probe's overlap with any set is at
    least its overlap with the core, minus the core n-grams missing from that set. This lower bound
    lets a group of near-duplicates be counted in one step.
    """

    def __init__(self, members: Sequence[Member], threshold: Fraction) -> None:
        super().__init__(members, threshold)
        self._core = _majority_bits([member.bits for member in self.members])
        for branch in reversed(self._forks):
            last_size = self.members[branch.stop - 1].size
            branch.largest_size = max(
                (c.largest_size for c in branch.children), default=last_size
            )
            for child in branch.children:
                edge_mask = (1 << branch.n_open_bits) - (1 << child.n_open_bits)
                n_missing = (
                    self._core & edge_mask & ~child.edge
                ).bit_count() + child.most_lacking
                branch.most_lacking = max(branch.most_lacking, n_missing)

    def similar_spans(
        self, probe: Member, min_index: int = 0
    ) -> Iterator[tuple[int, int]]:
        """Yield the same matches as `search`, as `[start, stop)` ranges of member indices."""
        overlap_weight, size_weight = self._weights

        def meets_threshold(overlap: int, size: int) -> bool:
            return overlap * overlap_weight >= (probe.size + size) * size_weight

        stack = [(self._root, 0)]
        while stack:
            branch, overlap = stack.pop()
            if (start := max(branch.first, min_index)) >= branch.stop:
                continue
            self.n_visits += 1
            overlap += (probe.bits & branch.edge).bit_count()
            suffix = probe.bits & (1 << branch.n_open_bits) - 1
            if not meets_threshold(
                overlap + min(suffix.bit_count(), branch.longest_rest),
                branch.smallest_size,
            ):
                continue
            min_overlap = overlap + max(
                (suffix & self._core).bit_count() - branch.most_lacking, 0
            )
            if meets_threshold(min_overlap, branch.largest_size):
                yield start, branch.stop
            elif branch.children:
                stack.extend((child, overlap) for child in branch.children)
            else:
                indices = range(start, branch.stop)
                yield from (
                    (i, i + 1)
                    for i in indices
                    if meets_threshold(overlap, self.members[i].size)
                )

    def partners(
        self,
        probes: Sequence[Member],
        n_rows: Mapping[int, int],
        self_join: bool = True,
    ) -> Counter[int]:
        """For each node in a pair from `join`, sum the `n_rows` of its matches."""
        prefix_sums = [0, *accumulate(n_rows[member.node] for member in self.members)]
        probe_totals = Counter()
        deltas = [0] * len(prefix_sums)
        for probe, min_index in self._probes(probes, self_join):
            for start, stop in self.similar_spans(probe, min_index):
                probe_totals[probe.node] += prefix_sums[stop] - prefix_sums[start]
                deltas[start] += n_rows[probe.node]
                deltas[stop] -= n_rows[probe.node]
        member_totals = {
            member.node: total
            for member, total in zip(self.members, accumulate(deltas))
        }
        return probe_totals + Counter(member_totals)
