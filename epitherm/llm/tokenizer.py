"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from epitherm.errors import MissingInputError
from epitherm.llm.arrays import TextChunk, to_binary_array

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TOKEN_IDS_TYPE = pa.list_(pa.int32())
LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_BYTES = 64 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with the job so that executors do not need the file.

    Set ``by_word`` only if the tokenizer uses the usual pre-tokenization pattern, where a run of
    letters is one pre-token and a space is attached to what follows or dropped. A word's token ids
    are then independent of context, so each task encodes every distinct word only once.
    """

    name: str
    definition: str = field(repr=False)
    by_word: bool = False

    @property
    def version(self) -> str:
        """The name and a digest of the definition, so that an edited file is another version."""
        return (
            f"{self.name}@{hashlib.sha256(self.definition.encode()).hexdigest()[:12]}"
        )


def load_vocabulary(
    file_name: str, folder: str | None = None, by_word: bool = False
) -> Vocabulary:
    """Load a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    path = Path(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), file_name)
    if not path.is_file():
        raise MissingInputError(
            f"Tokenizer file not found at {path}; name its folder in {TOKENIZER_DIR_ENV_VAR}"
        )
    return Vocabulary(path.stem, path.read_text(encoding="utf-8"), by_word)


class Encoder:
    """Tokenizes text within one Spark task. Adds no special tokens and decodes invalid UTF-8 as U+FFFD."""

    def __init__(self, vocabulary: Vocabulary):
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._by_word = vocabulary.by_word
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Never split inside an added token such as <|endoftext|>.
        reserved = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        chars = map(chr, range(256))
        self._ends_word = np.array(
            [
                char.isascii() and not char.isalpha() and char not in reserved
                for char in chars
            ]
        )
        if self._by_word:
            self._spellings = {
                ord(letter): self._spelling(letter) for letter in LATIN_LETTERS
            }
            self._spellings[ord(" ")] = self._spelling(" a").removesuffix("a")
        self._forget()

    def encode(
        self, chunk: TextChunk, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``end_id`` to each text if given."""
        boundaries = (
            _find_word_boundaries(chunk, self._ends_word)
            if self._by_word
            else np.unique(chunk.offsets)
        )
        pieces = to_binary_array(chunk.data, boundaries).dictionary_encode()
        if self._by_word:
            encoded_dictionary = self._recall(pieces.dictionary)
        else:
            encoded_dictionary = pa.array(
                map(self._text_ids, pieces.dictionary.to_pylist()), TOKEN_IDS_TYPE
            )
        encoded = encoded_dictionary.take(pieces.indices)
        token_ids = encoded.flatten().to_numpy()
        offsets = encoded.offsets.to_numpy()[
            np.searchsorted(boundaries, chunk.offsets)
        ].astype(np.int64)
        if end_id is None:
            return token_ids, offsets
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _text_ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )[0].ids

    def _spelling(self, text: str) -> str:
        """Normalize and pre-tokenize text that forms a single pre-token, returning the model's input."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(text) if normalizer is not None else text
        )[0][0]

    def _word_ids(self, words: list[bytes]) -> Iterator[list[int]]:
        """Yield the token ids of each word.

        A Latin-only word is one pre-token and normalizes per character, so it is passed directly to the model.
        """
        tokenize = self._tokenizer.model.tokenize
        is_latin_word = re.compile(f" ?[{LATIN_LETTERS}]+").fullmatch
        for word in words:
            if is_latin_word(text := word.decode(errors="replace")):
                yield [token.id for token in tokenize(text.translate(self._spellings))]
            else:
                yield self._text_ids(word)

    def _forget(self) -> None:
        self._known_words, self._known_ids = pa.array([], pa.binary()), pa.array(
            [], TOKEN_IDS_TYPE
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        if (
            len(self._known_words) > MAX_CACHED_WORDS
            or self._known_ids.nbytes > MAX_CACHED_BYTES
        ):
            self._forget()
        cache_idx = (
            pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        )
        cache_misses = np.flatnonzero(cache_idx < 0)
        cache_idx[cache_misses] = len(self._known_words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        new_ids = pa.array(self._word_ids(new_words.to_pylist()), TOKEN_IDS_TYPE)
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return self._known_ids.take(cache_idx)


def _find_word_boundaries(chunk: TextChunk, is_delimiter: np.ndarray) -> np.ndarray:
    """Return byte offsets guaranteed to be pre-token boundaries, based only on adjacent ASCII characters."""
    data = chunk.data
    is_printable = np.pad((data > ord(" ")) & (data <= ord("~")), 1)
    is_letter = ((data >= ord("a")) & (data <= ord("z"))) | (
        (data >= ord("A")) & (data <= ord("Z"))
    )
    is_boundary = np.append(
        (data == ord(" ")) & (is_printable[:-2] | is_printable[2:]), True
    )
    is_boundary[1:-1] |= is_letter[:-1] & is_delimiter.take(data[1:])
    is_boundary[chunk.offsets] = True
    return np.flatnonzero(is_boundary)
