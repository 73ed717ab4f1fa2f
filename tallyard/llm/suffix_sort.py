"""Non-recursive suffix array construction by Lyndon grouping, without lexicographic renaming.

Implements Baier, "Linear-time Suffix Sorting: A New Approach for Suffix Array Construction"
(2016). Phase 1 sorts the suffixes into groups that share the same longest Lyndon prefix, and
phase 2 sorts within each group. Both phases batch consecutive independent steps so that the
per-suffix work is vectorized in NumPy.
"""

import numpy as np

from tallyard.llm.arrays import Ragged, concat_ranges, run_bounds

# Minimum number of suffixes examined per phase 1 batch.
MIN_LOOKAHEAD = 256


def suffix_array(texts: Ragged) -> np.ndarray:
    """Return the positions in ``texts.values`` (one row of bytes per text) in suffix order.

    Suffixes do not cross text boundaries. Ties between equal suffixes are broken by text order.
    """
    groups = _SuffixGroups(texts)
    groups.refine()
    groups.emit()
    positions = np.cumsum(~groups.is_separator) - 1
    return positions[groups.order[groups.n_separators :]]


class _SuffixGroups:
    """An ordered partition of the suffixes, initially bucketed by first byte.

    Texts are delimited by unique separators that sort before any byte. ``order`` lists the
    positions group by group, and ``slot`` is its inverse permutation. A group's id is its first
    slot. Its members share a Lyndon word, their *context*, which spans from position ``p`` up to
    ``after[p]``. The contexts of the unprocessed positions cover the text without overlap, and
    ``before`` links each one to its left neighbour.
    """

    def __init__(self, texts: Ragged):
        symbols = np.insert(texts.values.astype(np.uint16) + 1, texts.offsets, 0)
        self.size = len(symbols)
        self.is_separator = symbols == 0
        self.n_separators = len(texts) + 1

        self.order = symbols.argsort(kind="stable")
        self.slot = np.empty_like(self.order)
        self.slot[self.order] = np.arange(self.size)
        counts = np.bincount(symbols)
        ends = counts.cumsum()
        self.group = np.where(self.is_separator, self.slot, (ends - counts)[symbols])
        self.group_end = np.arange(1, self.size + 1)
        used_symbols = counts.nonzero()[0][1:]
        self.group_end[(ends - counts)[used_symbols]] = ends[used_symbols]
        self.before = np.arange(-1, self.size - 1)
        self.after = np.arange(1, self.size + 1)

    def refine(self) -> None:
        """Process groups in descending order until every context is a longest Lyndon prefix.

        Each processed context is appended to the context of its previous smaller suffix. All
        greater suffixes are unlinked by then, so that is the nearest one to the left in another group.
        """
        batch_end, lookahead = self.size, MIN_LOOKAHEAD
        while batch_end > self.n_separators:
            batch_start = self._independent_from(batch_end, lookahead)
            members = np.sort(self.order[batch_start:batch_end])
            # A run of equal contexts shares the same previous smaller suffix.
            is_boundary = np.ones(len(members) + 1, bool)
            np.not_equal(self.after[members[:-1]], members[1:], out=is_boundary[1:-1])
            bounds = is_boundary.nonzero()[0]
            first_idx, last_idx = bounds[:-1], bounds[1:] - 1
            run_heads = members[first_idx]
            previous_smaller = self.before[run_heads]
            successors = self.after[members[last_idx]]
            self.after[previous_smaller] = successors
            self.before[successors] = previous_smaller
            self._split_off(
                previous_smaller, self.group[run_heads] + (last_idx - first_idx)
            )
            batch_end, lookahead = (
                batch_start,
                MIN_LOOKAHEAD + (lookahead // 2 + batch_end - batch_start) // 2,
            )

    def _independent_from(self, end: int, lookahead: int) -> int:
        """Return the start slot of the highest unprocessed groups that cannot split one another."""
        start = self.group[self.order[max(end - lookahead, self.n_separators)]]
        if self.group_end[start] == end:
            return start
        start = self.group_end[start]
        members = self.order[start:end]
        groups = self.group[members]
        left_groups = self.group[self.before[members]]
        dependent_group = (
            np.minimum(groups, left_groups) * (groups != left_groups)
        ).max()
        return self.group_end[dependent_group] if dependent_group >= start else start

    def _split_off(self, extended: np.ndarray, extension_rank: np.ndarray) -> None:
        """Move suffixes with extended contexts into new groups at the upper end of their old ones.

        ``extension_rank`` orders the extensions by appended context, then by repeat count.
        """
        keys = self.group[extended] * self.size + extension_rank
        sort_order = keys.argsort()
        extended = extended[sort_order]
        keys = keys[sort_order]
        old_groups = self.group[extended]
        bounds = run_bounds(old_groups)
        n_moved = bounds[1:] - bounds[:-1]
        self.group_end[old_groups[bounds[:-1]]] -= n_moved
        split_slots = self.group_end[old_groups]
        targets = split_slots + np.arange(len(old_groups)) - bounds[:-1].repeat(n_moved)

        bounds = run_bounds(keys)
        new_groups = targets[bounds[:-1]]
        sizes = bounds[1:] - bounds[:-1]
        self.group[extended] = new_groups.repeat(sizes)
        self.group_end[new_groups] = new_groups + sizes

        # Swap the old group's remaining suffixes from past the split into the slots freed before it.
        occupants = self.order[targets]
        freed = self.slot[extended]
        displaced = occupants[self.group[occupants] < split_slots]
        freed = freed[freed < split_slots]
        self.order[freed], self.slot[displaced] = displaced, freed
        self.order[targets], self.slot[extended] = extended, targets

    def emit(self) -> None:
        """Sort within each group by scanning the suffixes in ascending order.

        A suffix consists of its context followed by a smaller suffix, so the order within a group
        is induced by the order in which those successor suffixes are scanned.
        """
        pending_positions = (self.group_end[self.group] - self.group > 1).nonzero()[0]
        successors = self.after[pending_positions]
        n_dependents = np.bincount(successors, minlength=self.size)
        dependents = Ragged.of_lengths(
            pending_positions[successors.argsort(kind="stable")], n_dependents
        )
        pending_slots = bytearray(self.size)
        is_pending = np.frombuffer(pending_slots, bool)
        is_pending[self.slot[pending_positions]] = True
        next_slot = np.arange(self.size)

        scan_start = 0
        while (sorted_end := pending_slots.find(True, scan_start)) >= 0:
            scanned = self.order[scan_start:sorted_end]
            ready = dependents.values[
                concat_ranges(dependents.offsets[scanned], n_dependents[scanned])
            ]
            ready = ready[self.group[ready].argsort(kind="stable")]
            groups = self.group[ready]
            bounds = run_bounds(groups)
            groups = groups[bounds[:-1]]
            sizes = bounds[1:] - bounds[:-1]
            targets = concat_ranges(next_slot[groups], sizes)
            next_slot[groups] += sizes
            self.order[targets], is_pending[targets] = ready, False
            scan_start = sorted_end
