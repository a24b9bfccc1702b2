"""Static range asymmetric numeral system (rANS) codec (Duda, 2013) with interleaved coders (Giesen, 2014).

Token ``i`` of a block belongs to lane ``i % lanes``. Each lane has a 64-bit state, and all lanes share one
stream of 32-bit words. A checkpoint stores every lane's state and the stream offset, so the segments between
checkpoints can be decoded in parallel. Decoding a block requires only the frequency table. Layout (little-endian):

    magic "rANS" | uint32 each: table checksum, token count, lane count, segment count, checksum of the ids
    per segment: uint64 state of each lane | per segment: uint32 stream offset | uint32 words
    uint32 checksum of all preceding bytes
"""

import math
import struct
import zlib

import numpy as np

MAGIC = b"rANS"
HEADER = "<4s5I"
HEADER_SIZE = struct.calcsize(HEADER)
STATE_LOWER_BOUND = 2**31
TOKENS_PER_LANE = 512
MAX_ID = 2**22 - 1


class CorruptBlockError(ValueError):
    """A block is damaged, or was written with another frequency table."""


def normalise_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale per-id counts to frequencies that sum to a power of two, giving every observed id at least 1."""
    if not counts.any():
        counts = np.ones(1, np.int64)
    n_used = int(np.count_nonzero(counts))
    total = 2 ** min(max(16, n_used.bit_length() + 5), 24)
    frequencies = (counts > 0) + np.floor(
        counts / counts.sum() * (total - n_used)
    ).astype(np.int64)
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


class RansCodec:
    """Encodes and decodes blocks using a fixed frequency table."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequencies = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self._frequencies) - self._frequencies
        self._bits = int(frequencies.sum()).bit_length() - 1
        self._id_of_slot = np.repeat(
            np.arange(len(frequencies), dtype=np.int32), frequencies
        )
        self._checksum = zlib.crc32(frequencies.astype("<u4"))

    def encode(self, ids: np.ndarray, max_lanes: int, checkpoint_tokens: int) -> bytes:
        """Encode one block, checkpointing at least every ``checkpoint_tokens``. Short blocks use fewer lanes."""
        n_segments = max(1, math.ceil(len(ids) / checkpoint_tokens))
        n_lanes = max(1, min(max_lanes, len(ids) // n_segments // TOKENS_PER_LANE))
        n_steps = math.ceil(len(ids) / (n_segments * n_lanes))
        padding = np.full(
            n_segments * n_steps * n_lanes - len(ids), self._frequencies.argmax()
        )
        padded = np.concatenate([ids, padding]).reshape(n_segments, n_steps, n_lanes)
        frequencies = self._frequencies[padded]
        starts = self._starts[padded]
        if not frequencies.all():
            raise ValueError("an id has no frequency in the table")
        limits = frequencies << (63 - self._bits)
        complements = 2**self._bits - frequencies

        state = np.full(n_lanes, STATE_LOWER_BOUND, np.uint64)
        checkpoints = np.empty((n_segments, n_lanes), "<u8")
        words = np.empty(padded.shape, "<u4")
        emitted = np.empty(padded.shape, bool)
        # Encode in reverse so the decoder can read forwards.
        for segment in reversed(range(n_segments)):
            steps = (
                array[segment, ::-1]
                for array in (words, emitted, limits, frequencies, complements, starts)
            )
            for word, should_emit, limit, frequency, complement, start in zip(
                *steps, strict=True
            ):
                word[:] = state
                state = np.where(
                    np.greater_equal(state, limit, out=should_emit), state >> 32, state
                )
                state += state // frequency * complement + start
            checkpoints[segment] = state

        n_words = np.count_nonzero(emitted, axis=(1, 2))
        offsets = (np.cumsum(n_words) - n_words).astype("<u4")
        ids_checksum = zlib.crc32(ids.astype("<u4"))
        header = struct.pack(
            HEADER, MAGIC, self._checksum, len(ids), n_lanes, n_segments, ids_checksum
        )
        body = b"".join(
            [header, checkpoints.tobytes(), offsets.tobytes(), words[emitted].tobytes()]
        )
        return body + struct.pack("<I", zlib.crc32(body))

    def decode(self, block: bytes) -> np.ndarray:
        """Decode a block into token ids, validating each checkpoint and the block, table and id checksums."""
        body = memoryview(block)[:-4]
        if len(body) < HEADER_SIZE or struct.pack("<I", zlib.crc32(body)) != block[-4:]:
            raise CorruptBlockError("the block's bytes don't match their checksum")
        magic, table_checksum, n_tokens, n_lanes, n_segments, ids_checksum = (
            struct.unpack_from(HEADER, body)
        )
        if (magic, table_checksum) != (MAGIC, self._checksum):
            raise CorruptBlockError(
                "the block wasn't written with this frequency table"
            )
        checkpoints = np.frombuffer(
            body, "<u8", n_segments * n_lanes, HEADER_SIZE
        ).reshape(n_segments, n_lanes)
        offsets, words = np.split(
            np.frombuffer(body, "<u4", offset=HEADER_SIZE + checkpoints.nbytes),
            [n_segments],
        )

        ids = np.empty(
            (n_segments, math.ceil(n_tokens / checkpoints.size), n_lanes), np.int32
        )
        state = checkpoints
        last_read = offsets.astype(np.int64)[:, None] - 1
        words = np.append(words, 0).astype(np.uint64)
        for step in range(ids.shape[1]):
            slots = state & (2**self._bits - 1)
            ids[:, step] = decoded = self._id_of_slot.take(slots.view(np.int64))
            state = (
                self._frequencies.take(decoded) * (state >> self._bits)
                + slots
                - self._starts.take(decoded)
            )
            needs_renorm = state < STATE_LOWER_BOUND
            last_read = last_read[:, -1:] + needs_renorm.cumsum(axis=1)
            state = np.where(
                needs_renorm, state << 32 | words.take(last_read, mode="clip"), state
            )

        ids = ids.ravel()[:n_tokens]
        states_match = (
            np.array_equal(state[:-1], checkpoints[1:])
            and (state[-1] == STATE_LOWER_BOUND).all()
        )
        if not states_match or zlib.crc32(ids.astype("<u4")) != ids_checksum:
            raise CorruptBlockError(
                "the decoded ids don't match the block's checkpoints and checksum"
            )
        return ids
