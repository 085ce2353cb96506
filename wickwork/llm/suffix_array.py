"""Non-recursive suffix array construction by grouping on Lyndon prefixes (Baier, 2016; Bertram et al., 2021).

Suffixes are initially grouped by first symbol. Groups are finalized in descending order: each member's prefix is
appended to that of its previous smaller suffix, which moves to a new group directly above its old one. Members of a
finalized group share their longest Lyndon prefix and are sorted by the suffixes after it, which are in smaller groups.

Groups depend on each other within a text but are independent across texts. Texts are therefore sorted in batches,
with each step processing the next group of every text in a few vectorized operations.
"""

from typing import NamedTuple

import numpy as np

from wickwork.llm.batches import counts_to_bounds


class GroupStep(NamedTuple):
    """The groups finalized in one step, one per active text, with ``members`` in text order.

    ``slots`` are the output positions the groups occupy. A member's prefix repeats up to its ``follower``,
    and ``tier`` is its group's first slot plus that repeat count.
    """

    members: np.ndarray
    slots: np.ndarray
    tier: np.ndarray
    follower: np.ndarray


def build_suffix_array(
    symbols: np.ndarray, bounds: np.ndarray | None = None
) -> np.ndarray:
    """Return suffix start offsets in lexicographic order. If given, ``bounds`` delimits texts to sort separately.

    Symbols must be integers from 0 to 65,534.
    """
    bounds = np.array([0, len(symbols)]) if bounds is None else bounds
    # A zero sentinel before each text is the root of its previous-smaller pointers and terminates the previous text.
    padded = np.insert(symbols.astype(np.uint16) + 1, bounds, 0)
    roots = bounds + np.arange(len(bounds))
    rank = np.zeros(len(padded), np.int32)
    for step in reversed(_finalize_groups(padded, roots)):
        rank[
            step.members[
                (step.tier.astype(np.int64) << 32 | rank[step.follower]).argsort()
            ]
        ] = step.slots
    starts = np.full(len(padded), -1, np.int32)
    starts[np.delete(rank, roots)] = np.arange(len(symbols))
    return starts[starts >= 0]


def _finalize_groups(padded: np.ndarray, roots: np.ndarray) -> list[GroupStep]:
    groups, steps = _SuffixGroups(padded, roots), []
    prefix_end = np.arange(1, len(padded) + 1, dtype=np.int32)
    prefix_ending_at = np.arange(-1, len(padded), dtype=np.int32)
    lower_bounds = roots[:-1] + 1
    upper_bounds = roots[1:]
    while (is_active := upper_bounds > lower_bounds).any():
        lower_bounds = lower_bounds[is_active]
        upper_bounds = upper_bounds[is_active]
        group_ids = groups.ending_at[upper_bounds]
        members, first_slots, slots = groups.take(group_ids, upper_bounds)

        # Adjacent members repeat the same prefix and share a previous smaller suffix.
        ends = prefix_end[members]
        run_starts, repeats = _runs(ends[:-1] != members[1:])
        previous_smaller = prefix_ending_at[members[run_starts]]
        followers = ends[run_starts + repeats - 1]
        prefix_end[previous_smaller], prefix_ending_at[followers] = (
            followers,
            previous_smaller,
        )
        groups.promote(previous_smaller, repeats)

        tier = (
            first_slots
            + (run_starts + repeats - 1).repeat(repeats)
            - np.arange(len(members))
        )
        steps.append(
            GroupStep(
                members,
                slots.astype(np.int32),
                tier.astype(np.int32),
                followers.repeat(repeats),
            )
        )
        upper_bounds = group_ids
    return steps


class _SuffixGroups:
    """Suffix groups stored as adjacent slot ranges, each identified by its first slot.

    Member lists retain stale entries for suffixes that have moved to another group.
    """

    def __init__(self, padded: np.ndarray, roots: np.ndarray):
        count = len(padded)
        self.ending_at, self._end, self._list_start, self._list_size, self._group = (
            np.zeros((5, count + 1), np.int32)
        )
        self._lists = np.empty(2 * count, np.int32)
        self._used = count
        self._lists[:count] = by_symbol = np.argsort(padded, kind="stable")

        symbols = padded[by_symbol]
        text_ids = np.arange(len(roots), dtype=np.int32).repeat(
            np.diff(roots, append=count)
        )[by_symbol]
        starts, sizes = _runs(
            (symbols[1:] != symbols[:-1]) | (text_ids[1:] != text_ids[:-1])
        )
        by_text = np.argsort(text_ids[starts], kind="stable")
        group_ids = np.empty_like(starts)
        group_ids[by_text] = counts_to_bounds(sizes[by_text])[:-1]
        self._found(group_ids, starts, sizes, by_symbol)

    def take(
        self, group_ids: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the given groups' members in text order, each member's group id, and the groups' slots."""
        sizes = self._list_size[group_ids]
        entries = self._lists[_concat_ranges(self._list_start[group_ids], sizes)]
        entry_groups = group_ids.repeat(sizes)
        is_current = self._group[entries] == entry_groups
        return (
            entries[is_current],
            entry_groups[is_current],
            _concat_ranges(group_ids, ends - group_ids),
        )

    def promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes to new groups at the top of their old groups, in ascending order of ``repeats``."""
        keys = self._group[suffixes].astype(np.int64) << 32 | repeats
        order = keys.argsort(kind="stable")
        keys, promoted = keys[order], suffixes[order]
        starts, sizes = _runs(keys[1:] != keys[:-1])
        old_ids = keys[starts] >> 32
        first_subgroups, subgroup_counts = _runs(old_ids[1:] != old_ids[:-1])
        new_ids = (
            self._end[old_ids]
            - (starts + sizes)[first_subgroups + subgroup_counts - 1].repeat(
                subgroup_counts
            )
            + starts
        )

        partial_splits = first_subgroups[
            new_ids[first_subgroups] > old_ids[first_subgroups]
        ]
        self._end[old_ids[partial_splits]], self.ending_at[new_ids[partial_splits]] = (
            new_ids[partial_splits],
            old_ids[partial_splits],
        )
        self._lists[self._used : self._used + len(promoted)] = promoted
        self._found(new_ids, self._used + starts, sizes, promoted)
        self._used += len(promoted)

    def _found(
        self,
        group_ids: np.ndarray,
        list_starts: np.ndarray,
        sizes: np.ndarray,
        members: np.ndarray,
    ) -> None:
        self._end[group_ids], self.ending_at[group_ids + sizes] = (
            group_ids + sizes,
            group_ids,
        )
        self._list_start[group_ids], self._list_size[group_ids] = list_starts, sizes
        self._group[members] = group_ids.repeat(sizes)


def _runs(is_boundary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run, given a mask of boundaries between adjacent elements."""
    bounds = np.concatenate(((True,), is_boundary, (True,))).nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Like ``batches.concat_ranges``, but with less overhead for the many small calls made here."""
    ends = sizes.cumsum()
    return (starts - ends + sizes).repeat(sizes) + np.arange(ends[-1])
