"""Vectorised byte-pair encoding (BPE) of short pieces. Merges the lowest-ranked pair first, leftmost on ties."""

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.batches import (
    build_list_array,
    get_data_bytes,
    offsets_from_sizes,
    get_offsets,
    concatenate_ranges,
)

NO_TOKEN = 2**31 - 1
MAX_VECTORISED_PIECE_LENGTH = 48


@dataclass(frozen=True)
class MergeTable:
    """BPE lookup tables: rank to token bytes, single byte to token id, and token pair to merged token id."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    merged_ids: np.ndarray

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "MergeTable":
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        return cls(
            tokens=pa.array(
                map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
            ),
            byte_ids=np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            pairs=pd.Index(list(merges), dtype=np.int64),
            # Missing pairs get index -1, which selects the trailing NO_TOKEN sentinel.
            merged_ids=np.array([*merges.values(), NO_TOKEN], np.int32),
        )

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids. Duplicates are encoded once, and in-vocabulary pieces map to one token."""
        dict_encoded = pieces.dictionary_encode()
        distinct = dict_encoded.dictionary
        offsets = get_offsets(distinct)
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        ids = self.byte_ids[get_data_bytes(distinct)]

        vocab_ids = pc.index_in(distinct, self.tokens).fill_null(-1).to_numpy()
        ids[starts[vocab_ids >= 0]], sizes[vocab_ids >= 0] = (
            vocab_ids[vocab_ids >= 0],
            1,
        )
        long_pieces = np.flatnonzero(sizes > MAX_VECTORISED_PIECE_LENGTH)
        self._merge_short(ids, starts, sizes)
        merges = (
            dict(zip(self.pairs.tolist(), self.merged_ids.tolist()))
            if len(long_pieces)
            else {}
        )
        for piece in long_pieces:
            merged = _merge_long_piece(
                ids[offsets[piece] : offsets[piece + 1]].tolist(), merges
            )
            ids[starts[piece] : starts[piece] + len(merged)], sizes[piece] = (
                merged,
                len(merged),
            )
        return build_list_array(
            ids[concatenate_ranges(starts, sizes)], offsets_from_sizes(sizes)
        ).take(dict_encoded.indices)

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return self.merged_ids[self.pairs.get_indexer(pairs.ravel())].reshape(
            pairs.shape
        )

    def _merge_short(
        self, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Apply merges to the short pieces, updating ``ids`` and ``sizes`` in place.

        Pieces of equal length form the rows of a matrix with one padding column on each side. Each merge shortens
        a row by one token, so it is carried over into the matrix for the next smaller length.
        """
        max_size = min(int(sizes.max(initial=0)), MAX_VECTORISED_PIECE_LENGTH)
        pieces = np.empty(0, np.int64)
        tokens, ranks = np.empty((0, max_size + 2), np.int32), np.empty(
            (0, max_size + 1), np.int32
        )
        for size in range(max_size, 0, -1):
            new_pieces = np.flatnonzero(sizes == size)
            padded = np.pad(
                ids[starts[new_pieces, None] + np.arange(size)],
                [(0, 0), (1, 1)],
                constant_values=NO_TOKEN,
            )
            pieces, tokens = np.concatenate([pieces, new_pieces]), np.vstack(
                [tokens, padded]
            )
            ranks = np.vstack([ranks, self._merged(padded[:, :-1], padded[:, 1:])])

            pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(ranks)), pos]
            done = merged == NO_TOKEN
            ids[starts[pieces[done], None] + np.arange(size)], sizes[pieces[done]] = (
                tokens[done, 1:-1],
                size,
            )

            pieces, tokens, ranks, pos, merged = (
                values[~done] for values in (pieces, tokens, ranks, pos, merged)
            )
            rows = np.arange(len(pieces))
            before_merge = np.arange(size + 1) < pos[:, None]
            tokens = np.where(before_merge, tokens[:, :-1], tokens[:, 1:])
            ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            tokens[rows, pos] = merged
            ranks[rows, pos - 1] = self._merged(tokens[rows, pos - 1], merged)
            ranks[rows, pos] = self._merged(merged, tokens[rows, pos + 1])


def _merge_long_piece(ids: list[int], merges: dict[int, int]) -> list[int]:
    """Apply merges to a piece of any length in near-linear time, using a heap of pairs and a linked list of tokens."""
    ids = [NO_TOKEN, *ids, NO_TOKEN]
    next_pos = list(range(1, len(ids) + 1))
    prev_pos = list(range(-1, len(ids) - 1))

    def make_heap_entry(pos: int) -> int:
        return merges.get(ids[pos] << 32 | ids[next_pos[pos]], NO_TOKEN) << 32 | pos

    heap = sorted(map(make_heap_entry, range(len(ids) - 1)))
    while (entry := heapq.heappop(heap)) >> 32 != NO_TOKEN:
        merged, pos = divmod(entry, 2**32)
        if entry == make_heap_entry(pos):
            right_pos = next_pos[pos]
            ids[pos], ids[right_pos] = merged, NO_TOKEN
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            heapq.heappush(heap, make_heap_entry(prev_pos[pos]))
            heapq.heappush(heap, make_heap_entry(pos))
    return [token for token in ids if token != NO_TOKEN]
