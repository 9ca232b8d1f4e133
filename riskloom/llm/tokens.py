"""Encode full texts as token ids using a vocabulary from the ``tokenizers`` library."""

import json
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path
from string import ascii_letters, whitespace

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from riskloom.llm.tasks import split_text_chunks, get_utf8_buffers
from riskloom.llm.word_memory import WordCache

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")

_WORDS_PER_CALL = 128

# UTF-8 byte classes. All non-ASCII whitespace starts with one of four lead bytes.
_WHITESPACE_BYTES = set(whitespace.encode())
_LETTER_BYTES = set(ascii_letters.encode())
_NON_LETTER_BYTES = set(range(0x80)) - _LETTER_BYTES
_NON_WHITESPACE_BYTES = set(range(0x21, 0x100)) - {0xC2, 0xE1, 0xE2, 0xE3}

# Positions where a byte-level tokenizer always splits: after a run of ASCII letters or digits,
# before the whitespace preceding a word, and before a full stop or comma after a Han character.
_SAFE_TOKEN_BOUNDARY = re.compile(
    rb"(?<=[A-Za-z])[^A-Za-z\x80-\xFF]|(?<=[0-9])[^0-9\x80-\xFF]|\s[^\x00-\x20\xC2\xE1-\xE3]"
    rb"|(?<=[\xE5-\xE8][\x80-\xBF]{2})(?:" + "。|、|，".encode() + rb")"
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition. It is serialized with tasks, so executors need no file."""

    definition: str = field(repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a tokenizer file, defaulting to the byte-level vocabulary in ``TOKENIZER_DIR``."""
        tokenizer_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        return cls(tokenizer_path.read_text(encoding="utf-8"))


class Encoder:
    """Encodes arrays of non-null texts, treating special token strings as ordinary text.

    A byte-level tokenizer never merges across word boundaries, so each distinct word is encoded
    once and cached, which produces the same ids many times faster. Long texts are also processed in
    chunks, so they need little more memory than their ids. Other tokenizers encode each text whole.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(json.loads(vocabulary.definition))
        self.id_count = max(self._tokenizer.get_vocab().values()) + 1

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened ids and per-text offsets, appending ``end_id`` to each text if given."""
        if self._by_word:
            id_chunks, offsets = zip(
                *map(
                    self._encode_stretch, split_text_chunks(texts, _SAFE_TOKEN_BOUNDARY)
                )
            )
            ids = np.concatenate(id_chunks)
            offsets = sum(offsets)
            del id_chunks
        else:
            encoded = pa.array(
                map(self._ids_of, texts.to_pylist()), pa.large_list(pa.uint32())
            )
            ids = encoded.values.to_numpy()
            offsets = encoded.offsets.to_numpy()
        if end_id is None:
            return ids.astype(TOKEN_ID_DTYPE), offsets
        offsets = offsets + np.arange(len(offsets))
        terminated_ids = np.full(offsets[-1], end_id, TOKEN_ID_DTYPE)
        is_text = np.ones(offsets[-1], bool)
        is_text[offsets[1:] - 1] = False
        terminated_ids[is_text] = ids
        return terminated_ids, offsets

    def spans(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield token start and end offsets into the concatenated texts, one chunk at a time.

        Offsets are in code points. A token with only some of a character's bytes spans all of it.
        """
        if not self._by_word:
            yield self._reported_spans(texts.to_pylist())
            return
        base_offset = 0
        for chunk in split_text_chunks(texts, _SAFE_TOKEN_BOUNDARY):
            is_char_start = (get_utf8_buffers(chunk)[0] & 0xC0) != 0x80
            cumulative_chars = np.cumsum(is_char_start, dtype=np.int32) + base_offset
            byte_lengths = self._token_bytes[self._encode_stretch(chunk)[0]]
            byte_ends = np.cumsum(byte_lengths)
            yield cumulative_chars[byte_ends - byte_lengths] - 1, cumulative_chars[
                byte_ends - 1
            ]
            base_offset += int(np.count_nonzero(is_char_start))

    def _encode_stretch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, first_word_indices = _pretokenize(texts)
        ids, id_offsets = self._memory.ids_of(words)
        return ids, id_offsets[first_word_indices]

    def _reported_spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        spans = [np.empty((0, 2), np.int32)]
        base_offset = 0
        for text in texts:
            offsets = self._tokenizer.encode(text, add_special_tokens=False).offsets
            spans.append(np.array(offsets, np.int32).reshape(-1, 2) + base_offset)
            base_offset += len(text)
        starts, ends = np.concatenate(spans).T
        return starts, ends

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token. A byte-level vocabulary uses one character per byte."""
        tokens = map(self._tokenizer.id_to_token, range(self.id_count))
        return np.array([len(token or "") for token in tokens], np.int32)

    def _ids_of(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    @cached_property
    def _memory(self) -> WordCache:
        return WordCache(self._encode_words, self.id_count)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, using byte lengths to map the ids back to their words."""
        data, offsets = get_utf8_buffers(words)
        starts, ends = offsets[:-1], offsets[1:]
        # A word with a leading space can safely be appended to the previous one, which is faster.
        can_append = (data[starts] == ord(" ")) & (ends - starts > 1)
        can_append[can_append] = np.isin(
            data[starts[can_append] + 1], list(_NON_WHITESPACE_BYTES)
        )
        raw_bytes, id_buffer = data.tobytes(), array("I")
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = slice(batch_start, batch_start + _WORDS_PER_CALL)
            split_points = [
                starts[batch_start],
                *starts[batch][~can_append[batch]].tolist(),
                ends[batch][-1],
            ]
            texts = [
                raw_bytes[start:end].decode() for start, end in pairwise(split_points)
            ]
            (encoding,) = self._tokenizer.encode_batch_fast(
                [texts], is_pretokenized=True, add_special_tokens=False
            )
            id_buffer.fromlist(encoding.ids)
        ids = np.array(id_buffer, np.uint32)
        id_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)


@lru_cache(maxsize=1)
def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """Return this process's encoder, which uses one core and reuses its word cache across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(vocabulary)


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and model.get("type", "BPE") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in pre_tokenizers.ByteLevel.alphabet())
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed token boundaries, returning the words and per-text word offsets.

    Splits occur after a run of letters and before the whitespace character that precedes a word.
    A space stays attached to that word, while any other whitespace becomes a separate element.
    """
    data, offsets = get_utf8_buffers(texts)
    raw_bytes = data.tobytes()

    def build_mask(byte_class: set[int]) -> np.ndarray:
        return np.frombuffer(
            raw_bytes.translate(bytes(byte in byte_class for byte in range(256))), bool
        )

    precedes_word = (
        build_mask(_WHITESPACE_BYTES)[:-1] & build_mask(_NON_WHITESPACE_BYTES)[1:]
    )
    precedes_word[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = precedes_word
    is_boundary[1:-1] |= precedes_word & (data[:-1] != ord(" "))
    is_boundary[1:-1] |= (
        build_mask(_LETTER_BYTES)[:-1] & build_mask(_NON_LETTER_BYTES)[1:]
    )
    is_boundary[offsets] = True
    split_points = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(split_points) - 1, pa.py_buffer(split_points), pa.py_buffer(data)
    )
    return words, np.searchsorted(split_points, offsets)
