"""Encode text with the ``tokenizers`` library, caching the token ids of repeated words."""

from __future__ import annotations

import json
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sidelined.llm.batches import (
    binary_array,
    split_by_size,
    flatten_bytes,
    lengths_to_offsets,
)

_REMEMBERED_BYTES = 2**25
_MAX_CHUNKS = 256
_TEXTS_PER_BATCH = 1024
# The last two UTF-8 bytes of every non-ASCII whitespace character, the highest of which is U+3000.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


class Encoder:
    """A caching encoder that exactly matches the tokenizer in a JSON ``definition``, with no special tokens added.

    A plain byte-level BPE never merges across certain boundaries, such as the end of a word. Texts are split
    at those boundaries, and only pieces missing from this process's cache are tokenized. Any other tokenizer
    receives whole texts. Texts are never truncated or padded.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._cuts_freely = _is_plain_byte_bpe(json.loads(definition))
        self._met = pa.schema(
            {"piece": pa.binary(), "ids": pa.list_(pa.uint32())}
        ).empty_table()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the non-null ``texts`` and each text's offset into them."""
        if not self._cuts_freely:
            ids = self._tokenize(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        distinct_pieces, encoded_batches = _dictionary_encode_pieces(texts)
        pa.default_memory_pool().release_unused()
        ids_by_piece = self._recall(distinct_pieces)
        pa.default_memory_pool().release_unused()
        ids = [np.empty(0, np.uint32)]
        lengths = [np.empty(0, np.int32)]
        for piece_indices, offsets in encoded_batches:
            batch_ids = ids_by_piece.take(piece_indices)
            ids.append(batch_ids.values.to_numpy())
            lengths.append(np.diff(batch_ids.offsets.to_numpy()[offsets]))
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))

    def _recall(self, pieces: pa.Array) -> pa.ListArray:
        """Return token ids for the distinct ``pieces``. Cached pieces are neither copied nor put in a hash table."""
        # Frequent pieces tend to be cached first, so evict the newer half.
        while self._met.num_rows and self._met.nbytes > _REMEMBERED_BYTES:
            self._met = self._met.slice(0, self._met.num_rows // 2)
        matches = pc.index_in(self._met["piece"], value_set=pieces)
        hits = matches.drop_null().to_numpy()
        cached_ids = self._met["ids"].filter(matches.is_valid())
        misses = np.delete(np.arange(len(pieces)), hits)
        new_pieces = pieces.take(misses)
        new_ids = self._tokenize(new_pieces)
        if len(misses):
            self._met = pa.concat_tables(
                [self._met, pa.table([new_pieces, new_ids], schema=self._met.schema)]
            )
        if self._met["piece"].num_chunks > _MAX_CHUNKS:
            self._met = self._met.combine_chunks()
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.concatenate([hits, misses]))
        )

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        lengths, ids = [], [np.empty(0, np.uint32)]
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            batch = (
                texts[start : start + _TEXTS_PER_BATCH]
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            id_lists = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            lengths += map(len, id_lists)
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.concatenate(ids)
        )


def _dictionary_encode_pieces(
    texts: pa.Array,
) -> tuple[pa.Array, list[tuple[pa.Array, np.ndarray]]]:
    """Return the distinct pieces and, per batch of texts, the dictionary indices and each text's offset into them."""
    pieces, text_offsets = [], []
    for batch in split_by_size([pa.record_batch({"text": texts})], "text"):
        data, offsets = flatten_bytes(batch["text"])
        split_points = _find_safe_split_points(data, offsets)
        # Append an empty piece to each chunk, because Arrow would drop a chunk with no elements.
        pieces.append(binary_array(data, np.append(split_points, len(data))))
        text_offsets.append(np.searchsorted(split_points, offsets))
    encoded = pa.chunked_array(pieces, pa.binary()).dictionary_encode().chunks
    distinct_pieces = encoded[-1].dictionary if encoded else pa.array([], pa.binary())
    return distinct_pieces, [
        (chunk.indices, offsets)
        for chunk, offsets in zip(encoded, text_offsets, strict=True)
    ]


def _is_plain_byte_bpe(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["model"].get("dropout")
        and not any(
            set(token["content"]) & set(" \n.,")
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in definition["added_tokens"]
        )
    )


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets where the byte-level regex always ends a match, regardless of context.

    These are text boundaries, a space or newline after a non-whitespace character, and a period or
    comma after an ASCII letter.
    """
    prev_byte, next_byte = data[:-1], data[1:]
    is_word_end = ((next_byte == ord(" ")) | (next_byte == ord("\n"))) & (
        prev_byte > ord(" ")
    )
    multibyte = np.flatnonzero(is_word_end & (prev_byte >= 0x80))
    is_word_end[multibyte] = ~np.isin(
        data[multibyte - 1].astype(np.uint16) << 8 | data[multibyte],
        _MULTIBYTE_SPACE_SUFFIXES,
    )
    is_punct_boundary = ((next_byte == ord(".")) | (next_byte == ord(","))) & (
        (prev_byte | 0x20) - ord("a") < 26
    )
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = is_word_end | is_punct_boundary
    is_split_point[offsets] = True
    return np.flatnonzero(is_split_point)
