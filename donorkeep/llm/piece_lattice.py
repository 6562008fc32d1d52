"""SentencePiece segmentation as a best path through the lattice of all pieces that occur in a text.

For a unigram model, a path's score is the sum of its piece scores. For a BPE model all paths score zero, but two pieces
may be adjacent only if applying BPE to their concatenation yields the same two pieces. Exactly one path satisfies this
constraint: the BPE encoding of the whole text (Berglund and van der Merwe 2023). In both cases a path's continuation
depends only on its last piece, so a text segment acts as a max-plus matrix between the pieces at its two boundaries.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from donorkeep.llm.arrays import sizes_to_offsets, concat_ranges

NO_PIECE = -1

_NUM_CODE_POINTS = 0x110000
_UNREACHABLE_SCORE = -np.inf


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


class MergeRule:
    """Determines which pieces can be adjacent under BPE, from the merge sequence of each piece in isolation."""

    def __init__(self, ids: dict[str, int], scores: Sequence[float]):
        self._stride = len(scores)
        merges = {
            ids[piece[:split]] * self._stride + ids[piece[split:]]: scores[piece_id]
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._merges = pd.Index(list(merges), np.int64)
        self._merge_scores = np.array([*merges.values(), _UNREACHABLE_SCORE])
        self.buildable = np.zeros(len(scores), bool)
        self._first_stage = np.zeros(len(scores), np.int64)
        stages = []
        for piece, piece_id in ids.items():
            self._first_stage[piece_id], symbols = len(stages), list(piece)
            while True:
                pairs = (left + right for left, right in zip(symbols, symbols[1:]))
                candidates = [
                    (scores[ids[pair]], -index)
                    for index, pair in enumerate(pairs)
                    if pair in ids
                ]
                score, neg_index = max(candidates, default=(_UNREACHABLE_SCORE, 0))
                stages.append((ids.get(symbols[0], 0), ids.get(symbols[-1], 0), score))
                if not candidates:
                    break
                symbols[-neg_index : 2 - neg_index] = [
                    "".join(symbols[-neg_index : 2 - neg_index])
                ]
            self.buildable[piece_id] = len(symbols) == 1
        self._first_symbols, self._last_symbols, self._next_scores = map(
            np.array, zip(*stages)
        )

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges by score, leftmost first on ties, and reject it if a cross-boundary merge wins."""
        pair_indices, pairs = pd.factorize(left * self._stride + right)
        allowed = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        left, right = (
            self._first_stage[piece] for piece in np.divmod(pairs, self._stride)
        )
        while len(pending):
            boundary_pairs = (
                self._last_symbols[left] * self._stride + self._first_symbols[right]
            )
            boundary_scores = self._merge_scores[
                self._merges.get_indexer(boundary_pairs)
            ]
            left_scores = self._next_scores[left]
            right_scores = self._next_scores[right]
            merged = (boundary_scores > left_scores) & (boundary_scores >= right_scores)
            allowed[pending[merged]] = False
            active = np.flatnonzero(
                ~merged & (np.maximum(left_scores, right_scores) > _UNREACHABLE_SCORE)
            )
            left_first = left_scores[active] >= right_scores[active]
            pending = pending[active]
            left = left[active] + left_first
            right = right[active] + ~left_first
        return allowed[pair_indices]


class Lattice:
    """Finds the best paths for a batch of texts. An out-of-vocabulary character becomes an arc with ``unknown_id``.

    An arc's weight is ``weights[id]``. Without a ``rule``, any piece may follow any other.
    """

    def __init__(
        self,
        ids: dict[str, int],
        weights: np.ndarray,
        unknown_id: int,
        rule: MergeRule | None,
    ):
        self._ids = ids
        self._weights = weights
        self._unknown = unknown_id
        self._rule = rule
        self.longest = max(map(len, ids))
        self._lengths = np.ones(len(weights), np.int64)
        self._lengths[list(ids.values())] = list(map(len, ids))
        # A trie: node 0 is the root, and the n-th edge leads to node n + 1.
        nodes = {"": 0}
        for prefix in (
            piece[:stop] for piece in ids for stop in range(1, len(piece) + 1)
        ):
            nodes.setdefault(prefix, len(nodes))
        self._edges = pd.Index(
            [
                nodes[prefix[:-1]] * _NUM_CODE_POINTS + ord(prefix[-1])
                for prefix in nodes
                if prefix
            ]
        )
        self._piece_at = np.array([ids.get(prefix, NO_PIECE) for prefix in nodes])

    def _may_follow(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        allowed = np.ones(len(pieces), bool)
        if self._rule:
            constrained = np.flatnonzero(
                (prev_pieces != NO_PIECE)
                & (prev_pieces != self._unknown)
                & (pieces != self._unknown)
            )
            allowed[constrained] = self._rule.allows(
                prev_pieces[constrained], pieces[constrained]
            )
        return allowed

    def _arcs(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and piece id of every arc, shortest first. Negative symbols are text terminators."""
        starts, nodes = np.flatnonzero(symbols >= 0), 0
        arcs = []
        for length in range(1, self.longest + 1):
            nodes = (
                self._edges.get_indexer(
                    nodes * _NUM_CODE_POINTS + symbols[starts + length - 1]
                )
                + 1
            )
            pieces = self._piece_at[nodes]
            if length == 1:
                pieces[pieces == NO_PIECE] = self._unknown
            matched = np.flatnonzero(pieces != NO_PIECE)
            arcs.append((starts[matched], pieces[matched]))
            active = np.flatnonzero((nodes > 0) & (symbols[starts + length] >= 0))
            if len(active) == 0:
                break
            starts, nodes = starts[active], nodes[active]
        return tuple(map(np.concatenate, zip(*arcs)))

    def _forward(
        self, texts: Sequence[str], prev_pieces: np.ndarray | int
    ) -> tuple[np.ndarray, ...]:
        """Run the Viterbi forward pass, vectorised across texts. ``prev_pieces`` is the piece preceding each text.

        Each text has one cell per character plus a terminator. Returns each text's cell offset and, for each cell,
        its character and the score and last piece of the best path ending there.
        """
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        symbols = np.insert(
            code_points("".join(texts)).astype(np.int64), np.cumsum(sizes), -1
        )
        offsets = sizes_to_offsets(sizes + 1)
        best_scores = np.full(len(symbols), _UNREACHABLE_SCORE)
        last_pieces = np.full(len(symbols), NO_PIECE)
        best_scores[offsets[:-1]], last_pieces[offsets[:-1]] = 0, prev_pieces
        starts, pieces = self._arcs(symbols)
        steps = concat_ranges(0, sizes + 1)[starts].astype(
            np.min_scalar_type(sizes.max())
        )
        arcs_by_step = np.split(
            np.argsort(steps, kind="stable"), np.cumsum(np.bincount(steps))[:-1]
        )
        for arcs in arcs_by_step:
            start, piece = starts[arcs], pieces[arcs]
            end = start + self._lengths[piece]
            score = best_scores[start] + self._weights[piece]
            improved = np.flatnonzero(score > best_scores[end])
            improved = improved[
                self._may_follow(last_pieces[start[improved]], piece[improved])
            ]
            best_scores[end[improved]], last_pieces[end[improved]] = (
                score[improved],
                piece[improved],
            )
        return offsets, symbols, best_scores, last_pieces

    def segment(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backtrack each text's best path. Return the piece ids, their first characters, and the per-text offsets."""
        offsets, symbols, _, last_pieces = self._forward(texts, NO_PIECE)
        path_pieces = np.full(len(symbols), NO_PIECE)
        cells = offsets[1:] - 1
        while len(cells := cells[last_pieces[cells] != NO_PIECE]):
            pieces = last_pieces[cells]
            cells = cells - self._lengths[pieces]
            path_pieces[cells] = pieces
        starts = np.flatnonzero(path_pieces != NO_PIECE)
        return path_pieces[starts], symbols[starts], np.searchsorted(starts, offsets)

    def states(self, text: str, boundary: int) -> np.ndarray:
        """Return the (start, end, piece) arcs covering the character before ``boundary``. Every path uses exactly one."""
        if boundary == 0:
            return np.array([[0, 0, NO_PIECE]])
        spans = (
            (start, end)
            for start in range(max(boundary - self.longest, 0), boundary)
            for end in range(boundary, min(start + self.longest, len(text)) + 1)
        )
        arcs = (
            (start, end, self._ids.get(text[start:end], self._unknown))
            for start, end in spans
        )
        return np.array(
            [arc for arc in arcs if arc[2] != self._unknown or arc[1] == arc[0] + 1]
        )

    def transfer_matrices(
        self, segments: Sequence[tuple[str, np.ndarray, np.ndarray]]
    ) -> list[np.ndarray]:
        """For each (text, entry states, exit states), compute the best score from each entry's end to each exit's end."""
        suffixes = [
            text[end:] for text, entries, _ in segments for end in entries[:, 1]
        ]
        offsets, _, best_scores, last_pieces = self._forward(
            suffixes, np.concatenate([entries[:, 2] for _, entries, _ in segments])
        )
        entry_offsets = sizes_to_offsets([len(entries) for _, entries, _ in segments])
        cells = [
            (offsets[entry_offset : entry_offset + len(entries)] - entries[:, 1])[
                :, None
            ]
            + exits[:, 0]
            for entry_offset, (_, entries, exits) in zip(entry_offsets, segments)
        ]
        flat_cells = np.concatenate([block.ravel() for block in cells])
        pieces = np.concatenate(
            [np.tile(exits[:, 2], len(entries)) for _, entries, exits in segments]
        )
        scores = np.where(
            self._may_follow(last_pieces[flat_cells], pieces),
            best_scores[flat_cells] + self._weights[pieces],
            _UNREACHABLE_SCORE,
        )
        blocks = np.split(scores, np.cumsum([block.size for block in cells])[:-1])
        return [
            block.reshape(cell_block.shape) for block, cell_block in zip(blocks, cells)
        ]


def best_states(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best path's state before each matrix and after the last, starting in state 0.

    Max-plus products are associative, so adjacent matrices are multiplied in pairs and the shorter chain is solved
    recursively. That gives each pair's entry and exit states, which determine its intermediate state.
    """
    if len(matrices) == 1:
        return [0, int(matrices[0][0].argmax())]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    products = [(left[:, :, None] + right).max(axis=1) for left, right in pairs]
    outer_states = best_states([*products, *matrices[2 * len(pairs) :]])
    states = [0]
    for (left, right), entry_state, exit_state in zip(
        pairs, outer_states, outer_states[1:]
    ):
        states += [int((left[entry_state] + right[:, exit_state]).argmax()), exit_state]
    return states + outer_states[len(pairs) + 1 :]
