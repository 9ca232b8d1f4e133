"""Vectorized splitting of text arrays on ASCII separators, without a Python loop per word."""

import re
from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import translate

from riskloom.llm.tasks import split_text_chunks, get_utf8_buffers

# This byte never occurs in valid UTF-8, so it is a safe sentinel for all separators.
_SEPARATOR_BYTE = 0xFF


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


class WordSplitter:
    """Split text into words on bytes that match ``separator``, lowercasing ASCII letters."""

    def __init__(self, separator: bytes) -> None:
        self._separator = re.compile(separator)
        self._folding = self._separator.sub(
            bytes([_SEPARATOR_BYTE]), bytes(range(256)).lower()
        )

    def numbered(
        self, texts: pa.Array, word_to_id: Callable[[bytes], int], dtype: type
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, for each chunk, the id of every word and the index of its source text.

        ``word_to_id`` is called once per distinct word in a chunk.
        """
        for chunk in split_text_chunks(texts, self._separator):
            words, text_indices = self._split(chunk)
            encoded = words.dictionary_encode()
            word_ids = np.fromiter(
                map(word_to_id, encoded.dictionary.to_numpy(False)), dtype
            )
            yield word_ids[encoded.indices.to_numpy()], text_indices

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, text_offsets = get_utf8_buffers(texts)
        normalized = data.tobytes().translate(self._folding)
        is_word_byte = np.frombuffer(normalized, np.uint8) != _SEPARATOR_BYTE
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_word = is_word_byte[boundaries[:-1]]

        word_offsets = np.r_[0, np.cumsum(np.diff(boundaries)[is_word])]
        buffers = [
            None,
            pa.py_buffer(word_offsets),
            pa.py_buffer(normalized.translate(None, bytes([_SEPARATOR_BYTE]))),
        ]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        word_counts = np.diff(np.searchsorted(boundaries[:-1][is_word], text_offsets))
        return words, np.repeat(np.arange(len(texts), dtype=np.int32), word_counts)
