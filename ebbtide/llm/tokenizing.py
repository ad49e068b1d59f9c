"""Tokenize text in Spark tasks using a Hugging Face ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from ebbtide.llm.text import iter_chunks, lengths_to_offsets, to_utf8_bytes

# Synthetic text mixing each kind of whitespace with letters, digits, diacritics and punctuation.
_PROBE_TEXT = " It's  a\tTest,\r\n12 34\x0bdon 't\x0c\u0301e ÉCOLE!? . . \n\nThe end. "

# Patterns for a Latin, Greek or Cyrillic word and its trailing punctuation. The dotted capital I
# is excluded because its lowercase form ends in a combining mark that merges with the punctuation.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-įı-ſΑ-ΡΣ-ωЀ-џ]+"
_PUNCTUATION = "[.,;:!?]"

_CACHE_SLOTS = 1 << 23
_CACHE_BYTES = 64 << 20
_TEXTS_PER_BATCH = 256
_WORDS_PER_TEXT = 64


@dataclass(frozen=True)
class TextEncoder:
    """A serializable tokenizer for Spark tasks, with its end-of-document token id.

    Attributes:
        dtype: smallest unsigned type that fits every token id, used for shuffles and storage.
        by_word: whether the tokenizer is case-insensitive and splits on whitespace and punctuation.
            If so, a word's token ids are independent of context and workers can cache them.
    """

    vocabulary: Broadcast[_Vocabulary]
    end_id: int
    dtype: str
    by_word: bool

    @classmethod
    def from_file(cls, spark: SparkSession, path: str, end_id: int) -> TextEncoder:
        """Load and broadcast a tokenizer JSON file, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        dtype = (
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        probe = pa.array([_PROBE_TEXT])
        by_word = _WordCache(tokenizer, dtype)(probe) == _tokenize(
            tokenizer, dtype, probe
        )
        vocabulary = _Vocabulary(tokenizer.to_str(), dtype, by_word)
        return cls(spark.sparkContext.broadcast(vocabulary), end_id, dtype, by_word)

    def encode_chunks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize ``text``, yielding each chunk with its flattened token ids and row offsets."""
        encode = self.vocabulary.value.encode
        for chunk in iter_chunks(batches):
            id_lists = encode(chunk["text"])
            ids = id_lists.values.to_numpy()
            offsets = id_lists.offsets.to_numpy()
            yield chunk, np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )


@dataclass
class _Vocabulary:
    """Broadcast tokenizer state, cached by a Python worker only while its tasks keep using it."""

    definition: str
    dtype: str
    by_word: bool

    @cached_property
    def encode(self) -> Callable[[pa.Array], pa.Array]:
        """The function that maps texts to lists of token ids."""
        # Spark allocates one core per task, but tokenizers would start a thread on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer_args = Tokenizer.from_str(self.definition), self.dtype
        return (
            _WordCache(*tokenizer_args)
            if self.by_word
            else partial(_tokenize, *tokenizer_args)
        )


def _tokenize(tokenizer: Tokenizer, dtype: str, texts: pa.Array) -> pa.Array:
    lengths, ids = [], [np.empty(0, dtype)]
    for batch in batched(texts.to_numpy(zero_copy_only=False), _TEXTS_PER_BATCH):
        id_lists = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        lengths.extend(map(len, id_lists))
        ids.append(np.fromiter(chain.from_iterable(id_lists), dtype))
    return _to_list_array(lengths_to_offsets(lengths), np.concatenate(ids))


def _to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


class _WordCache:
    """Tokenizes texts word by word using a bounded cache.

    Each word hashes to a slot that points to an entry. Comparing the text detects collisions.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: str):
        self._tokenize = partial(_tokenize, tokenizer, dtype)
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        return self._of_texts(texts)

    def _forget(self) -> None:
        self._entry_in = np.zeros(_CACHE_SLOTS, np.int32)
        self._words = pa.array([""])
        self._ids = self._tokenize(self._words)

    def _of_texts(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.values.dictionary_encode()
        ids = self._of_words(dict_encoded.dictionary.cast(pa.string())).take(
            dict_encoded.indices
        )
        return _to_list_array(
            ids.offsets.to_numpy()[words.offsets.to_numpy()], ids.values
        )

    def _of_words(self, words: pa.Array) -> pa.Array:
        hashes = np.fromiter(
            map(xxh3_64_intdigest, to_utf8_bytes(words)), np.uint64, len(words)
        )
        slots = hashes % _CACHE_SLOTS
        entries = self._entry_in[slots]
        is_miss = pc.not_equal(self._words.take(entries), words).to_numpy(
            zero_copy_only=False
        )
        if is_miss.any():
            new_words = words.filter(is_miss)
            new_ids = self._of_new_words(new_words)
            entries[is_miss] = len(self._words) + np.arange(len(new_words))
            self._entry_in[slots[is_miss]] = entries[is_miss]
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(entries)

    def _of_new_words(self, words: pa.Array) -> pa.Array:
        """Tokenize cache misses.

        Many differ from a cached word only by case or trailing punctuation, so retry the lookup
        after lowercasing and splitting off the punctuation.
        """
        is_word, is_normalized = (
            pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)
            for pattern in (f"^{_LETTERS}{_PUNCTUATION}*$", r"^[^A-Z[:punct:]]+$")
        )
        masks = (is_word & is_normalized, is_word & ~is_normalized, ~is_word)
        normalized_idx, variant_idx, other_idx = map(np.flatnonzero, masks)
        lowercased = pc.ascii_lower(words.take(variant_idx))
        id_groups = [
            self._of_bare_words(words.take(normalized_idx)),
            self._of_texts(
                pc.replace_substring_regex(lowercased, f"{_PUNCTUATION}+", r" \0")
            ),
            self._tokenize(words.take(other_idx)),
        ]
        return pa.concat_arrays(id_groups).take(
            np.argsort(np.concatenate([normalized_idx, variant_idx, other_idx]))
        )

    def _of_bare_words(self, words: pa.Array) -> pa.Array:
        """Tokenize normalized words in space-joined groups to amortize per-call overhead.

        Falls back to tokenizing each word separately if word boundaries cannot be recovered.
        """
        groups = _to_list_array(
            np.append(np.arange(0, len(words), _WORDS_PER_TEXT), len(words)), words
        )
        ids = self._tokenize(pc.binary_join(groups, " ")).values.to_numpy()
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            _to_list_array(np.append(0, word_ends), ids)
            if len(word_ends) == len(words)
            else self._tokenize(words)
        )
