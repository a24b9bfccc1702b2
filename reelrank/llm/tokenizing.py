"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from reelrank.llm.batches import (
    build_list_array,
    concatenate_list_groups,
    slices_by_size,
    offsets_from_sizes,
    get_offsets,
    chunked_udf,
)
from reelrank.llm.texts import sanitise_text

REMEMBERED_BYTES = 2**26
CHARACTERS_PER_CALL = 2048
SLICE_BYTES = 2**23

# No Unicode normalisation form composes these letters with each other or with closing punctuation.
LATIN_LETTERS = "".join(
    letter for letter in map(chr, range(0x250)) if letter.lower().isalpha()
)
CLOSING_PUNCTUATION = ".,;:!?"

# Words, punctuation and numbers separated by every kind of ASCII whitespace.
_PROBE_TEXT = " The cat's\t'll  sat,\n\n12 34\r\n. .\x0bof the\x0cÉté  a \n"


def token_ids(
    text: Column | str, tokenizer_file: str, end_id: int | None = None
) -> Column:
    """Encode the full text as token ids, adding no special tokens except an optional trailing ``end_id``.

    Null is treated as empty text. The tokenizer file only needs to exist on the driver.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    return chunked_udf(
        lambda: TextEncoder(tokenizer_json, end_id).encode, "array<int>", SLICE_BYTES
    )(sanitise_text(text))


def checksums(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the CRC-32 of each id sequence delimited by ``offsets``, encoded as little-endian uint32."""
    uint32_ids = ids.astype("<u4")
    return np.array(
        [
            zlib.crc32(uint32_ids[start:end])
            for start, end in zip(offsets[:-1], offsets[1:])
        ],
        np.int64,
    )


class TextEncoder:
    """Per-task tokenizer with a word-level cache.

    If the tokenizer splits on whitespace and discards it, a text's ids are the concatenation of its words' ids.
    Each distinct word is then tokenised once and cached, up to a fixed memory limit. Other tokenizers encode
    whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int | None) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.int32()))
        self._goes_by_words = (
            self._tokenizer.pre_tokenizer is not None and self._ignores_white_space()
        )
        self._spelling = self._learn_spelling() if self._goes_by_words else {}

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._goes_by_words:
            words = pc.ascii_split_whitespace(texts.cast(pa.string()))
            dict_encoded = words.flatten().dictionary_encode()
            ids = concatenate_list_groups(
                self._look_up(dict_encoded.dictionary).take(dict_encoded.indices),
                get_offsets(words),
            )
        else:
            encodings = (
                self._tokenizer.encode(text, add_special_tokens=False)
                for text in texts.to_pylist()
            )
            ids = pa.array(
                (encoding.ids for encoding in encodings), pa.list_(pa.int32())
            )
        if self._end_id is None:
            return ids
        offsets = get_offsets(ids)
        return build_list_array(
            np.insert(ids.flatten().to_numpy(), offsets[1:], self._end_id),
            offsets + range(len(offsets)),
        )

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        normalised = normalizer.normalize_str(text) if normalizer is not None else text
        return [
            pre_token
            for pre_token, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(
                normalised
            )
        ]

    def _added_tokens(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def _ignores_white_space(self) -> bool:
        word_pre_tokens = [
            pre_token
            for word in _PROBE_TEXT.split()
            for pre_token in self._pre_tokens(word)
        ]
        return self._pre_tokens(_PROBE_TEXT) == word_pre_tokens and all(
            token.split() == [token] for token in self._added_tokens()
        )

    def _learn_spelling(self) -> dict[int, str]:
        """Build a translation table from letters and closing punctuation to their pre-tokenised forms.

        The table lets plain words go directly to the model, skipping half of the library's work. It is empty if
        the mapping is context-dependent or could bypass an added token.
        """
        char_map = {
            ord(letter): " ".join(self._pre_tokens(letter)) for letter in LATIN_LETTERS
        }
        char_map |= {
            ord(punct): " " + " ".join(self._pre_tokens(punct))
            for punct in CLOSING_PUNCTUATION
        }
        probes = [
            letters + punct
            for letters in (LATIN_LETTERS, LATIN_LETTERS[::-1])
            for punct in CLOSING_PUNCTUATION
        ]
        is_context_independent = all(
            self._pre_tokens(probe) == probe.translate(char_map).split(" ")
            for probe in probes
        )
        preserves_added_tokens = all(
            token.strip(LATIN_LETTERS + CLOSING_PUNCTUATION)
            for token in self._added_tokens()
        )
        return char_map if is_context_independent and preserves_added_tokens else {}

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids for an array of distinct words, tokenising any cache misses."""
        # Hashing the few words in this chunk is cheaper than hashing the entire cache.
        match_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = np.asarray(
            pc.match_substring_regex(
                words.take(misses), f"^[{LATIN_LETTERS}]+[{CLOSING_PUNCTUATION}]?$"
            )
        )
        is_plain = is_plain & bool(self._spelling)
        cache_indices[np.concatenate([misses[is_plain], misses[~is_plain]])] = len(
            self._words
        ) + np.arange(len(misses))
        plain_words = words.take(misses[is_plain])
        other_words = words.take(misses[~is_plain])
        word_ids = pa.concat_arrays(
            [
                self._word_ids,
                self._tokenise_plain(plain_words),
                self._tokenise(other_words.to_pylist()),
            ]
        )
        if self._words.nbytes + word_ids.nbytes < REMEMBERED_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, plain_words, other_words]),
                word_ids,
            )
        return word_ids.take(cache_indices)

    def _tokenise_plain(self, words: pa.Array) -> pa.Array:
        """Tokenise Latin-script words by calling the model directly, once per distinct pre-token."""
        normalised = (
            "\n".join(words.to_pylist())
            .translate(self._spelling)
            .split("\n")[: len(words)]
        )
        pre_tokens = pc.split_pattern(pa.array(normalised, pa.string()), " ")
        dict_encoded = pre_tokens.flatten().dictionary_encode()
        ids, offsets = [], [0]
        for tokens in map(
            self._tokenizer.model.tokenize, dict_encoded.dictionary.to_pylist()
        ):
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        return concatenate_list_groups(
            build_list_array(np.array(ids, np.int32), offsets).take(
                dict_encoded.indices
            ),
            get_offsets(pre_tokens),
        )

    def _tokenise(self, words: list[str]) -> pa.Array:
        """Tokenise space-prefixed words in batches, mapping tokens back to words by their start offsets."""
        sizes = np.fromiter(map(len, words), np.int64) + 1
        ids, counts = [], np.zeros(len(words), np.int64)
        for chunk in slices_by_size(sizes, CHARACTERS_PER_CALL):
            encoding = self._tokenizer.encode(
                " " + " ".join(words[chunk]), add_special_tokens=False
            )
            ids += encoding.ids
            counts[chunk] = np.diff(
                np.searchsorted(
                    [start for start, _ in encoding.offsets],
                    offsets_from_sizes(sizes[chunk]),
                )
            )
        return build_list_array(np.array(ids, np.int32), offsets_from_sizes(counts))
