"""Inverted index that retrieves all entries meeting a score threshold using block-max WAND (Ding and Suel, 2011).

Blocks are aligned to the same eight entries in all posting lists (Dimopoulos, Nepomnyachiy and Suel, 2013), so
a block's postings fit in a one-byte bitmask. The threshold is fixed, so blocks are independent and the cursors
of many queries can be advanced together with vectorized operations.
"""

import numpy as np

from tripledger.llm import arrays

_BLOCK = 8
_CURSORS_AT_ONCE = 1 << 18

# Index of the lowest set bit of each byte. An exhausted cursor points past the end of its block.
_POSITION = np.array(
    [(bits & -bits).bit_length() - 1 if bits else _BLOCK for bits in range(1 << _BLOCK)]
)

# Floating-point tolerance, so that rounding differences from summation order never prune a hit.
_ROUNDING = 1e-9


class BlockMaxIndex:
    """Index of (term hash, entry ID, weight) postings. A score sums the weights of the query's distinct terms."""

    def __init__(self, terms: np.ndarray, entries: np.ndarray, weights: np.ndarray):
        self._terms, term_ids = np.unique(terms, return_inverse=True)
        self._num_blocks = int(entries.max()) // _BLOCK + 1

        # A cell is one block of one posting list.
        cell_keys, cell_ids = np.unique(
            term_ids * self._num_blocks + entries // _BLOCK, return_inverse=True
        )
        self._first_cell = np.searchsorted(
            cell_keys, np.arange(len(self._terms) + 1) * self._num_blocks
        )
        self._block = cell_keys % self._num_blocks
        self._weights = np.zeros((len(cell_keys), _BLOCK))
        self._weights[cell_ids, entries % _BLOCK] = weights
        self._postings = np.packbits(
            self._weights > 0, axis=1, bitorder="little"
        ).ravel()
        self._block_max = self._weights.max(axis=1)
        self._list_max = np.maximum.reduceat(self._block_max, self._first_cell[:-1])

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term ID for each hash, or -1 if the term is not indexed."""
        return arrays.lookup_indices(self._terms, hashes)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return all (query, entry, score) hits scoring at least ``threshold``, given (query ID, term ID) pairs."""
        queries, terms = np.divmod(
            arrays.distinct((queries * len(self._terms) + terms)[terms >= 0]),
            len(self._terms),
        )
        is_candidate = (
            np.bincount(queries, self._list_max[terms]) >= threshold - _ROUNDING
        )
        queries, terms = queries[is_candidate[queries]], terms[is_candidate[queries]]
        if not len(queries):
            return []

        offsets = np.append(arrays.run_starts(queries), len(queries))
        num_cells = self._first_cell[terms + 1] - self._first_cell[terms]
        hits = []
        for batch in arrays.slice_by_budget(
            np.add.reduceat(num_cells, offsets[:-1]) + self._num_blocks,
            _CURSORS_AT_ONCE,
        ):
            pairs = slice(offsets[batch.start], offsets[batch.stop])
            query_ids = queries[offsets[batch]]
            first_task = (
                arrays.parent_indices(np.diff(offsets[batch.start : batch.stop + 1]))
                * self._num_blocks
            )
            cells = arrays.concat_ranges(
                self._first_cell[terms[pairs]], num_cells[pairs]
            )
            tasks = np.repeat(first_task, num_cells[pairs]) + self._block[cells]
            for task, slot, score in self._search_blocks(
                tasks, cells, threshold - _ROUNDING
            ):
                query_idx, block = divmod(task, self._num_blocks)
                hits.append((int(query_ids[query_idx]), block * _BLOCK + slot, score))
        return hits

    def _search_blocks(
        self, tasks: np.ndarray, cells: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Run WAND for each task, a (query, block) pair, with one cursor per cell."""
        hits = []
        max_scores = self._block_max[cells]
        postings = self._postings[cells]
        is_active = np.bincount(tasks, max_scores) >= threshold
        task_ids = np.arange(len(is_active))
        while is_active.any():
            active_cursors = np.flatnonzero(is_active[tasks] & (postings > 0))
            task_ids = task_ids[is_active]
            tasks = (np.cumsum(is_active) - 1)[tasks[active_cursors]]
            cells = cells[active_cursors]
            max_scores = max_scores[active_cursors]
            postings = postings[active_cursors]

            # The pivot is the first entry where the cursors' cumulative upper bound reaches the threshold.
            upper_bounds = np.bincount(
                tasks * _BLOCK + _POSITION[postings], max_scores, len(task_ids) * _BLOCK
            )
            pivots = (upper_bounds.reshape(-1, _BLOCK).cumsum(axis=1) < threshold).sum(
                axis=1
            )
            cursor_pivots = pivots.astype(np.uint8)[tasks]

            at_pivot = np.flatnonzero((postings >> cursor_pivots) & 1)
            scores = np.bincount(
                tasks[at_pivot],
                self._weights[cells[at_pivot], cursor_pivots[at_pivot]],
                len(task_ids),
            )
            is_hit = scores >= threshold
            hits += zip(
                task_ids[is_hit].tolist(),
                pivots[is_hit].tolist(),
                scores[is_hit].tolist(),
                strict=True,
            )

            postings = postings >> (cursor_pivots + 1) << (cursor_pivots + 1)
            is_active = (
                np.bincount(tasks, max_scores * (postings > 0), len(task_ids))
                >= threshold
            )
        return hits
