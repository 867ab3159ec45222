"""Cached word-by-word encoding, so that each worker runs the tokenizer about once per distinct word."""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from querytrail.llm.batches import TokenizedTexts, to_utf8_buffer

ID_BYTES = 4

# The characters with Unicode's White_Space property.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LATIN = "".join(filter(str.isalpha, map(chr, range(0x100))))
_PUNCTUATION = ".,;:!?#$%&*)"
_PLAIN_WORD = re.compile(f" ?[{_LATIN}]++")
_SEGMENT = re.compile(
    rf"{_PLAIN_WORD.pattern}(?=[ {_PUNCTUATION}])|[{_SPACE}]*+[^{_SPACE}]++|[{_SPACE}]++"
)

# UTF-8 bytes: the second-to-last byte of non-ASCII whitespace, and both bytes of accented Latin-1 letters.
_MULTIBYTE_SPACE_BYTES = "\x80\x81\x9a\xc2"
_ACCENTED_LEAD_BYTE = "\xc3"
_ACCENTED_TRAILING_BYTES = "".join(
    chr(letter.encode()[1]) for letter in _LATIN if letter >= "\xc0"
)

_TABLE_BYTES = 48 * 2**20
_RECENT_SEGMENTS = 100_000
_PROBE_TEXT = (
    "It's  a probe:\n\n 12 words,\tcafé \N{COMBINING ACUTE ACCENT} and more.  "
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, defaulting to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def pack_token_ids(ids: list[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def split_segments(text: str) -> list[str]:
    """Split text before each run of whitespace, and between a plain word and its trailing punctuation.

    No pre-token spans such a boundary or depends on the text across it.
    """
    return _SEGMENT.findall(text)


def split_segments_batch(texts: pa.Array) -> TokenizedTexts:
    """Split a batch of texts at the subset of ``split_segments`` boundaries detectable from the surrounding bytes."""
    data, offsets = to_utf8_buffer(texts)

    def is_in(characters: str) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(chr(byte) in characters for byte in range(256))), bool
        )

    is_space = is_in(string.whitespace)
    is_punctuation = is_in(_PUNCTUATION)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] > is_space[:-1]
    is_boundary[2:-1] &= ~is_in(_MULTIBYTE_SPACE_BYTES)[:-2]
    is_boundary[1:-1] |= is_punctuation[1:] & is_in(string.ascii_letters)[:-1]
    is_boundary[2:-1] |= (
        is_punctuation[2:]
        & is_in(_ACCENTED_TRAILING_BYTES)[1:-1]
        & is_in(_ACCENTED_LEAD_BYTE)[:-2]
    )
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    encoded = segments.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


class CachingEncoder:
    """Encodes segments as packed token ids, keeping the results in bounded caches."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._merge = self.tokenizer.model.tokenize
        self._spelling = _build_plain_char_map(self.tokenizer)
        self._known = pa.schema(
            {"segment": pa.large_string(), "ids": pa.large_binary()}
        ).empty_table()

    def ids_of(self, text: str) -> bytes:
        if self._spelling and _PLAIN_WORD.fullmatch(text):
            return pack_token_ids(
                [token.id for token in self._merge(text.translate(self._spelling))]
            )
        return pack_token_ids(self.tokenizer.encode(text, add_special_tokens=False).ids)

    @cached_property
    def _recent_ids_of(self) -> Callable[[str], bytes]:
        return lru_cache(_RECENT_SEGMENTS)(self.ids_of)

    def encode(self, segments: list[str]) -> bytes:
        return b"".join(map(self._recent_ids_of, segments))

    def encode_each(self, segments: TokenizedTexts) -> pa.Array:
        """Return the packed token ids of every segment in a batch by joining the distinct segments to a cache table.

        A full cache evicts its newer half, because frequent words tend to be cached first.
        """
        vocab_indices = pc.index_in(self._known["segment"], segments.vocabulary)
        hit_indices = vocab_indices.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(vocab_indices.is_valid())
        row_indices = np.full(len(segments.vocabulary), -1)
        row_indices[hit_indices] = np.arange(len(hit_indices))
        new_segments = segments.vocabulary.filter(row_indices < 0)
        row_indices[row_indices < 0] = np.arange(len(hit_indices), len(row_indices))
        new_ids = pa.array(
            list(map(self.ids_of, new_segments.to_numpy(zero_copy_only=False))),
            pa.large_binary(),
        )

        batches = [
            *self._known.to_batches(),
            pa.record_batch([new_segments, new_ids], schema=self._known.schema),
        ]
        if self._known.nbytes + batches[-1].nbytes > _TABLE_BYTES:
            del batches[len(batches) // 2 :]
        self._known = pa.Table.from_batches(filter(len, batches), self._known.schema)
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            row_indices[segments.codes]
        )


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A tokenizer definition, broadcast so that executors do not need access to its file."""

    state: Broadcast

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> BroadcastTokenizer:
        """Load and broadcast a ``tokenizers`` file. Raise ValueError if it merges words across whitespace."""
        definition = Path(path).read_text(encoding="utf-8")
        encoder = CachingEncoder(definition)
        probe = " ".join([*_get_added_tokens(encoder.tokenizer), _PROBE_TEXT])
        batch_encoded, _ = to_utf8_buffer(
            encoder.encode_each(split_segments_batch(pa.array([probe])))
        )
        if (
            not encoder.encode(split_segments(probe))
            == batch_encoded
            == encoder.ids_of(probe)
        ):
            raise ValueError(f"{path} does not end its pre-tokens where words end")
        return cls(spark.sparkContext.broadcast({"definition": definition}))

    def encoder(self) -> CachingEncoder:
        """Return this worker's encoder, cached on the broadcast value so that it is reused across tasks."""
        state = self.state.value
        if "encoder" not in state:
            state["encoder"] = CachingEncoder(state["definition"])
        return state["encoder"]


def _get_added_tokens(tokenizer: Tokenizer) -> list[str]:
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def _build_plain_char_map(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Map plain-word characters to the model's alphabet, or return None if a plain word is not always one pre-token.

    The map lets most uncached words skip the normalizer and pre-tokenizer, which cost twice as much as the merge step.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            pre_token
            for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    if not tokenizer.pre_tokenizer or any(
        map(_PLAIN_WORD.fullmatch, _get_added_tokens(tokenizer))
    ):
        return None
    char_map = {ord(letter): "".join(pre_tokenize(letter)) for letter in _LATIN}
    char_map[ord(" ")] = "".join(pre_tokenize(" a")).removesuffix(char_map[ord("a")])
    probes = _LATIN, f" {_LATIN}{_LATIN[::-1]}"
    return (
        char_map
        if all(pre_tokenize(word) == [word.translate(char_map)] for word in probes)
        else None
    )
