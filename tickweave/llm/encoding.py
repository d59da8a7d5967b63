"""Encoding batches of texts with a file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import string
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tickweave.llm.words import (
    to_list_array,
    lengths_to_offsets,
    from_lists,
    chunk_texts,
    utf8_bytes,
)

# The first bytes of the white space characters beyond ASCII, in UTF-8.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

# The library's results are large, so it gets only so much text at a time.
_BYTES_PER_CALL = 2**16

# A string costs the library as much as a word does, so pieces are passed to it joined.
_PIECES_PER_STRING = 64


@dataclass(frozen=True)
class Encoder:
    """Gives exactly the library's ids, without special tokens of its own adding, truncation or padding.

    A byte-level tokenizer starts afresh at each word and each run of punctuation. Texts are cut there, and each
    distinct piece of a batch is encoded only once. Any other tokenizer has no ``token_bytes`` and gets texts whole.
    """

    tokenizer: Tokenizer
    id_type: type
    token_bytes: np.ndarray | None

    @classmethod
    def from_file(cls, path: str, greatest_extra_id: int = 0) -> Encoder:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added = {
            number: token.content.encode()
            for number, token in tokenizer.get_added_tokens_decoder().items()
        }
        spellings = {
            number: token for token, number in tokenizer.get_vocab().items()
        } | added
        token_bytes = np.bincount(
            list(spellings), list(map(len, spellings.values()))
        ).astype(np.int64)
        id_type = np.uint16 if max(*spellings, greatest_extra_id) < 2**16 else np.uint32
        return cls(
            tokenizer, id_type, token_bytes if _is_plain_byte_level(tokenizer) else None
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """For one part of the texts after another: the part, its ids end to end, and their bounds."""
        parts = list(chunk_texts(texts))
        if self.token_bytes is None:
            yield from ((part, *self._encode_each(texts[part])) for part in parts)
            return
        pieces, piece_bounds = zip(*(self._cut(texts[part]) for part in parts))
        pieces = pa.chunked_array(pieces).unify_dictionaries().chunks
        known = self._encode_joined(pieces[0].dictionary)
        for part, own, bounds in zip(parts, pieces, piece_bounds):
            ids, id_bounds = from_lists(known.take(own.indices))
            yield part, ids, id_bounds[bounds]

    def _cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The pieces of texts without nulls, and their bounds."""
        data, text_bounds = utf8_bytes(texts)
        is_cut = self._fresh_starts(data)
        is_cut[text_bounds] = True
        cuts = np.flatnonzero(is_cut)
        return _to_string_array(data, cuts).dictionary_encode(), np.searchsorted(
            cuts, text_bounds
        )

    def _encode_joined(self, pieces: pa.Array) -> pa.ListArray:
        """Join the pieces wherever that changes no token, and tell their tokens apart again by length."""
        data, bounds = utf8_bytes(pieces)
        is_border = ~self._fresh_starts(data)[bounds]
        is_border[::_PIECES_PER_STRING] = True
        ids, _ = self._encode_each(_to_string_array(data, bounds[is_border]))
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), bounds)
        )

    def _encode_each(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # A task has one core, on which the library's own threads only cost time and memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids, lengths = [np.zeros(0, self.id_type)], []
        for part in chunk_texts(strings, _BYTES_PER_CALL):
            encodings = self.tokenizer.encode_batch_fast(
                strings[part].to_pylist(), add_special_tokens=False
            )
            encoded = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(encoded), self.id_type))
            lengths.extend(map(len, encoded))
        return np.concatenate(ids), lengths_to_offsets(lengths)

    def _fresh_starts(self, data: np.ndarray) -> np.ndarray:
        """For each place between two bytes, whether the tokens on either side are sure not to depend on the other.

        That holds where an ASCII word meets ASCII punctuation or white space, and at the last space before a word.
        """
        added = [
            token.content.encode()
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        letters = list((string.ascii_letters + string.digits).encode())
        marks = list(string.punctuation.encode())
        parts = np.zeros((256, 256), bool)
        opens_word = np.arange(256) > ord(" ")
        parts[np.ix_(letters, marks)] = parts[
            np.ix_(letters + marks, list(string.whitespace.encode()))
        ] = True
        for pair in chain.from_iterable(map(pairwise, added)):
            parts[pair] = False
        opens_word[[*_UNICODE_SPACE_LEAD_BYTES, *(token[0] for token in added)]] = False

        fresh = np.zeros(len(data) + 1, bool)
        fresh[1:-1] = parts.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
        spaces = np.flatnonzero((data[:-1] == ord(" ")) & ~fresh[:-2])
        fresh[spaces] = opens_word[data[spaces + 1]]
        return fresh


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer splits by the byte-level pattern alone, and each token stands for its own bytes."""
    settings = json.loads(tokenizer.to_str())
    splitter = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        settings["normalizer"] is None
        and splitter.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and model["type"] == "BPE"
        and not any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in settings["added_tokens"]
        )
    )


def _to_string_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
