"""Document-level features for the quality ranker: character distribution, repetition and word frequencies."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from querytrail.llm.batches import TokenizedTexts, sorted_distinct, to_utf8_buffer

# Byte classes whose relative frequencies are features. The remaining bytes (control characters) form one more class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,",
    b"!?",
    b";:'\"()-",
    b"|",
    b"#$%&*",
    b"+/<=>@[\\]^_`{}~",
    bytes(range(128, 256)),
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_CLASS_TABLE = bytes(
    next((i for i, members in enumerate(_BYTE_CLASSES, 1) if byte in members), 0)
    for byte in range(256)
)

# Words are bucketed by length in bytes: below 2, below 4, below 9, below 21, and longer.
_WORD_LENGTH_LIMITS = np.array([2, 4, 9, 21])
_NUM_LENGTH_CLASSES = len(_WORD_LENGTH_LIMITS) + 1

NUM_SHAPE_FEATURES = _NUM_BYTE_CLASSES + _NUM_LENGTH_CLASSES + 3
NUM_WORD_FEATURES = 256
NUM_FEATURES = NUM_SHAPE_FEATURES + NUM_WORD_FEATURES


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text: shape features followed by hashed word frequencies. Null is treated as empty.

    Each feature is the square root of a ratio, which gives rare signals more weight and normalizes for text length.
    """
    data, offsets = to_utf8_buffer(texts)
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)
    byte_counts = np.array(
        [
            np.bincount(text, minlength=_NUM_BYTE_CLASSES)
            for text in np.split(byte_classes, offsets[1:-1])
        ]
    )

    words = TokenizedTexts.of(texts)
    text_indices = words.owners()
    codes = words.codes
    word_counts = np.maximum(words.counts, 1)

    def compute_class_frequencies(
        vocab_classes: np.ndarray, num_classes: int
    ) -> np.ndarray:
        counts = np.bincount(
            text_indices * num_classes + vocab_classes[codes],
            minlength=len(texts) * num_classes,
        )
        return counts.reshape(-1, num_classes) / word_counts[:, None]

    def compute_repetition_rate(lag: int) -> np.ndarray:
        is_repeat = (codes[lag:] == codes[:-lag]) & (
            text_indices[lag:] == text_indices[:-lag]
        )
        return (
            np.bincount(text_indices[lag:][is_repeat], minlength=len(texts))
            / word_counts
        )

    word_lengths = pc.binary_length(words.vocabulary).to_numpy()
    distinct_counts = np.bincount(
        sorted_distinct(text_indices << 32 | codes) >> 32, minlength=len(texts)
    )
    ratios = [
        byte_counts / np.maximum(np.diff(offsets), 1)[:, None],
        compute_class_frequencies(
            np.searchsorted(_WORD_LENGTH_LIMITS, word_lengths, side="right"),
            _NUM_LENGTH_CLASSES,
        ),
        compute_repetition_rate(1),
        compute_repetition_rate(2),
        np.log1p(distinct_counts) / np.log1p(word_counts),
        compute_class_frequencies(
            (words.hashes() % NUM_WORD_FEATURES).astype(np.int64), NUM_WORD_FEATURES
        ),
    ]
    return np.sqrt(np.column_stack(ratios))
