"""Turning Arrow arrays of texts into token ids, with a vocabulary of the `tokenizers` library."""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ebbwatch.llm.batches import iter_text_slices

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_ENCODE_CHUNK_BYTES = 32 << 10
_LOOKUP_CHUNK_BYTES = 8 << 20
_MAX_CACHE_BYTES = 5 << 20
_WORDS_PER_LINE = 32
_WORD_SEPARATOR = "^"


class TextEncoder:
    """Hands whole texts to the tokenizer that a JSON definition describes, without truncation or special tokens."""

    def __init__(self, definition: str):
        # A task has one core, but the library would start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For consecutive chunks of the texts, their ids end to end and the place where each text's ids end."""
        for chunk in iter_text_slices(texts):
            ids = self._ids(texts[chunk])
            yield ids.flatten().to_numpy(), np.cumsum(ids.value_lengths().to_numpy())

    def _ids(self, texts: pa.Array) -> pa.ListArray:
        parts = [pa.array([], _TOKEN_IDS_TYPE)]
        for chunk in iter_text_slices(texts, _ENCODE_CHUNK_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            parts.append(pa.array([each.ids for each in encodings], _TOKEN_IDS_TYPE))
        return pa.concat_arrays(parts)


class CachedWordEncoder(TextEncoder):
    """Gives the same ids for a tokenizer that drops white space, but hands it only words that it has not met.

    The first few megabytes of distinct words are remembered, and the frequent ones are among the first.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._words = pa.array([], pa.string())
        self._spellings = pa.array([], _TOKEN_IDS_TYPE)
        self._divider = self._ids(pa.array([_WORD_SEPARATOR]))[0].as_py()

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """As for whole texts."""
        for part in (
            texts[rows] for rows in iter_text_slices(texts, _LOOKUP_CHUNK_BYTES)
        ):
            first, numbers, spellings = self._look_up(part)
            pa.default_memory_pool().release_unused()
            for chunk in iter_text_slices(part):
                bounds = first[chunk.start : chunk.stop + 1]
                ids = spellings.take(numbers[bounds[0] : bounds[-1]])
                yield ids.flatten().to_numpy(), ids.offsets.to_numpy()[
                    bounds[1:] - bounds[0]
                ]

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.ListArray]:
        """Where each text's words begin, each word's number, and the ids that belong to each number."""
        words = pc.ascii_split_whitespace(texts)
        known = len(self._words)
        # Words are numbered as they first appear, so those that are remembered keep their numbers.
        numbered = pa.concat_arrays(
            [self._words.cast(texts.type), words.values]
        ).dictionary_encode()
        spellings = pa.concat_arrays(
            [self._spellings, self._word_ids(numbered.dictionary[known:])]
        )
        remembered = next(iter_text_slices(numbered.dictionary, _MAX_CACHE_BYTES))
        self._words, self._spellings = (
            numbered.dictionary[remembered],
            spellings[remembered],
        )
        return words.offsets.to_numpy().copy(), numbered.indices[known:], spellings

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word. The tokenizer is slow to start on a text, so words go in lines with a divider.

        A line in which the divider's id turns up more often than it was put in is done again word by word.
        """
        if len(self._divider) != 1 or not len(words):
            return self._ids(words)
        starts = np.arange(0, len(words), _WORDS_PER_LINE)
        ended = pc.binary_join_element_wise(
            words.cast(pa.string()), _WORD_SEPARATOR, " "
        )
        lines = self._ids(
            pc.binary_join(pa.ListArray.from_arrays([*starts, len(words)], ended), " ")
        )
        dividers = np.add.reduceat(
            lines.values.to_numpy() == self._divider[0], lines.offsets.to_numpy()[:-1]
        )
        is_clear = dividers == np.diff(starts, append=len(words))

        ids = lines.filter(is_clear).flatten().to_numpy()
        ends = np.flatnonzero(ids == self._divider[0])
        divided = pa.ListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )
        again = np.repeat(~is_clear, _WORDS_PER_LINE)[: len(words)]
        places = np.where(again, len(divided) + np.cumsum(again), np.cumsum(~again)) - 1
        return pa.concat_arrays([divided, self._ids(words.filter(again))]).take(places)
