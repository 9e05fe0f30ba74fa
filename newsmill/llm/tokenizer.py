"""Batch tokenization using a Hugging Face ``tokenizers`` vocabulary file."""

from __future__ import annotations

from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession

from newsmill.llm.arrays import WordBatch, lengths_to_offsets
from newsmill.storage.locations import Location

_MAX_FILE_BYTES = 64 << 20
_MEMORY_BYTES = 64 << 20
_WORDS_PER_CALL = 256

# A tokenizer is considered whitespace-insensitive if this text encodes the same whole or by word.
_PROBE_TEXT = "One two,\tthree's  4\n\n(five)\r\n six. "


class Tokenizer:
    """Encodes batches of texts on executors, appending ``end_id`` and no other special tokens."""

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        file = Location(spark, path)
        if file.size() > _MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large for a tokenizer file")
        definition = file.read_text()
        self._definition = spark.sparkContext.broadcast(definition)
        self.end_id = end_id
        max_id = max(
            end_id, *tokenizers.Tokenizer.from_str(definition).get_vocab().values()
        )
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text boundaries. Nulls are treated as empty."""
        ids, bounds = _get_encoder(self._definition.value).encode(texts.fill_null(""))
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))


class _Encoder:
    """Encodes texts, caching token ids per word if the tokenizer is whitespace-insensitive."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._ids(_PROBE_TEXT) == [
            *chain.from_iterable(map(self._ids, _PROBE_TEXT.split()))
        ]
        if self._by_word:
            # Add a separator token that cannot occur in a word, so one call can encode many words.
            self._tokenizer.add_tokens([tokenizers.AddedToken("\n", normalized=False)])
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            ids_per_text = [
                np.array(self._ids(text), np.uint32) for text in texts.to_pylist()
            ]
            return np.concatenate(ids_per_text), lengths_to_offsets(
                [len(ids) for ids in ids_per_text]
            )
        words = WordBatch.of(texts)
        encoded = self._look_up(words.distinct.cast(pa.large_string())).take(
            words.indices
        )
        return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[words.bounds]

    def _look_up(self, words: pa.Array) -> pa.Array:
        # Frequent words tend to be cached early, so evict the newest entries first.
        while self._words.nbytes + self._word_ids.nbytes > _MEMORY_BYTES:
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        if len(cache_misses := words.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(cache_misses)
            )
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, cache_misses]),
                pa.concat_arrays([self._word_ids, self._encode_words(cache_misses)]),
            )
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        batches = batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        ids = np.concatenate(
            [np.array(self._ids("\n".join(b) + "\n"), np.uint32) for b in batches]
        )
        separator_indices = np.flatnonzero(ids == self._tokenizer.token_to_id("\n"))
        bounds = np.append(0, separator_indices - np.arange(len(separator_indices)))
        return pa.LargeListArray.from_arrays(bounds, np.delete(ids, separator_indices))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


_get_encoder = lru_cache(maxsize=1)(_Encoder)
