"""Detect licence names and notices using a positional index of rare words.

Template words are weighted by their inverse document frequency (IDF) over the whole corpus. Each occurrence of one of
a template's rarest words gives a candidate start position. The template's remaining postings are intersected with the
text at their relative offsets, and its key phrases are verified. Enough rare words are looked up that a span containing
none of them cannot reach the minimum coverage. Texts are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querytrail.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    slices,
    sorted_distinct,
)
from querytrail.llm.frames import ddl_to_arrow_schema, select_texts
from querytrail.llm.license_templates import TEMPLATES, Template

_SEPARATORS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

# To tolerate insertions and deletions, allow one position of slack for every this many words in a notice.
_WORDS_PER_SHIFT = 8

_SCAN_SCHEMA = (
    "doc_id long, n_words long, matches array<"
    "struct<first_word long, end_word long, template int, label string, coverage double, outweighed boolean>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all ``matches``, sorted by position, for each row.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. Each match has a word span
    (zero-based, end-exclusive), its ``template`` index and ``label``, and its ``coverage``: the fraction of the
    template's weight that matched. A match is ``outweighed`` if higher-weight matches overlap most of it, such as a
    licence name inside its notice; ties go to the earlier template. Null texts are treated as empty, long texts are not
    truncated, rows with null or duplicate IDs are scanned like any other, and other columns are ignored.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    texts = select_texts(docs)
    lexicon = sorted(
        {word for template in templates for word in _tokenize(template.text)}
    )
    index = _TemplateIndex(
        templates, lexicon, _compute_idf(texts, lexicon), min_coverage
    )
    schema = ddl_to_arrow_schema(_SCAN_SCHEMA)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = TokenizedTexts.of(batch["text"], _SEPARATORS_TO_SPACE)
            yield pa.record_batch(
                [batch["doc_id"], words.counts, index.matches_in(words)], schema=schema
            )

    return texts.mapInArrow(scan_batches, _SCAN_SCHEMA)


def _compute_idf(texts: DataFrame, lexicon: list[bytes]) -> np.ndarray:
    """Compute the smoothed IDF of each lexicon word. An extra sentinel entry tracks the total document count."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(lexicon) + 1, np.int64)
        for batch in slices(batches):
            words = TokenizedTexts.of(batch["text"], _SEPARATORS_TO_SPACE)
            word_positions, term_ids = _lookup_words(words, lexicon)
            doc_freqs += np.bincount(
                sorted_distinct(term_ids << 32 | words.owners()[word_positions]) >> 32,
                minlength=len(doc_freqs),
            )
            doc_freqs[-1] += batch.num_rows
        yield pa.record_batch(
            {"entry": np.arange(len(doc_freqs)), "holders": doc_freqs}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_doc_freqs, "entry long, holders long"
    )
    doc_freqs = dict(partial_counts.groupBy("entry").agg(F.sum("holders")).collect())
    num_docs = doc_freqs.get(len(lexicon), 0)
    return np.array(
        [
            1 + math.log((num_docs + 1) / (doc_freqs.get(term_id, 0) + 1))
            for term_id in range(len(lexicon))
        ]
    )


@dataclass(frozen=True)
class _Postings:
    """A template's term IDs (``entries``) and IDF ``weights`` by position, plus rare-word and key-phrase offsets."""

    label: str
    entries: list[int]
    weights: np.ndarray
    rarest: np.ndarray
    key_phrases: list[range]
    slack: int

    @classmethod
    def of(
        cls,
        template: Template,
        term_to_id: dict[bytes, int],
        idf: np.ndarray,
        min_coverage: float,
    ) -> _Postings:
        words = _tokenize(template.text)
        term_ids = [term_to_id[word] for word in words]
        phrases = [
            _find_phrase_span(_tokenize(phrase), words)
            for phrase in template.key_phrases or [template.text]
        ]
        weights = idf[term_ids]
        by_rarity = np.argsort(-weights, kind="stable")
        num_skippable = np.searchsorted(
            np.cumsum(weights[by_rarity]),
            (1 - min_coverage) * weights.sum(),
            side="right",
        )
        slack = len(words) // _WORDS_PER_SHIFT if template.key_phrases else 0
        return cls(
            template.label,
            term_ids,
            weights,
            by_rarity[: num_skippable + 1],
            phrases,
            slack,
        )

    def intersect(self, positions: list[np.ndarray]) -> list[tuple[int, float, float]]:
        """Return rare-word candidate starts that match all key phrases, and their coverage with and without slack."""

        def get_candidate_starts(offset: int) -> np.ndarray:
            return positions[self.entries[offset]] - offset

        def compute_coverage(slack: int) -> np.ndarray:
            missing = [
                ~_has_value_within_tolerance(positions[term_id], starts + offset, slack)
                for offset, term_id in enumerate(self.entries)
            ]
            return 1 - self.weights @ np.array(missing) / self.weights.sum()

        starts = sorted_distinct(
            np.concatenate([get_candidate_starts(offset) for offset in self.rarest])
        )
        for phrase in self.key_phrases:
            if not len(starts):
                break
            rarest_offset, *other_offsets = sorted(
                phrase, key=lambda offset: -self.weights[offset]
            )
            exact_starts = get_candidate_starts(rarest_offset)
            for offset in other_offsets:
                exact_starts = exact_starts[
                    _has_value_within_tolerance(
                        positions[self.entries[offset]], exact_starts + offset, 0
                    )
                ]
            starts = starts[
                _has_value_within_tolerance(exact_starts, starts, self.slack)
            ]
        return (
            list(zip(starts, compute_coverage(self.slack), compute_coverage(0)))
            if len(starts)
            else []
        )


class _TemplateIndex:
    """Postings for all templates. The index grows only with the templates, so it is shipped with every task."""

    def __init__(
        self,
        templates: Sequence[Template],
        lexicon: list[bytes],
        idf: np.ndarray,
        min_coverage: float,
    ):
        term_to_id = {word: term_id for term_id, word in enumerate(lexicon)}
        self.templates = [
            _Postings.of(template, term_to_id, idf, min_coverage)
            for template in templates
        ]
        self.lexicon = lexicon
        self.min_coverage = min_coverage
        self.margin = 2 * max(
            (len(template.entries) for template in self.templates), default=1
        )

    def matches_in(self, words: TokenizedTexts) -> list[list[tuple]]:
        """Return the matches for each text. Texts are searched as one batch, padded so that no match spans two."""
        doc_offsets = words.bounds + self.margin * (
            1 + 2 * np.arange(len(words.bounds))
        )
        word_positions, term_ids = _lookup_words(words, self.lexicon)
        sort_keys = (
            word_positions + self.margin * (1 + 2 * words.owners()[word_positions])
        ) | term_ids << 40
        split_points = lengths_to_offsets(
            np.bincount(term_ids, minlength=len(self.lexicon))
        )[1:-1]
        positions = np.split(np.sort(sort_keys) & (2**40 - 1), split_points)

        candidates = [
            (
                -coverage * template.weights.sum(),
                template_id,
                -exact_coverage,
                start,
                coverage,
            )
            for template_id, template in enumerate(self.templates)
            for start, coverage, exact_coverage in template.intersect(positions)
            if coverage >= self.min_coverage
        ]
        matches = [[] for _ in words.counts]
        matched_by_template: dict[int, set[int]] = {}
        matched_positions: set[int] = set()
        for _, template_id, _, start, coverage in sorted(candidates):
            template = self.templates[template_id]
            span = range(start, start + len(template.entries))
            if (
                2
                * len(
                    matched_by_template.setdefault(template_id, set()).intersection(
                        span
                    )
                )
                > len(span)
                and template.slack
            ):
                continue
            outweighed = 2 * len(matched_positions.intersection(span)) > len(span)
            matched_by_template[template_id].update(span)
            matched_positions.update(span)
            doc_index = (
                np.searchsorted(doc_offsets, start + self.margin, side="right") - 1
            )
            length = words.bounds[doc_index + 1] - words.bounds[doc_index]
            first_word = max(span.start - doc_offsets[doc_index], 0)
            end_word = min(span.stop - doc_offsets[doc_index], length)
            matches[doc_index].append(
                (
                    first_word,
                    end_word,
                    template_id,
                    template.label,
                    coverage,
                    outweighed,
                )
            )
        return list(map(sorted, matches))


def _lookup_words(
    words: TokenizedTexts, lexicon: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and term IDs of the words that are in the lexicon."""
    term_ids = (
        pc.index_in(words.vocabulary, pa.array(lexicon, pa.large_binary()))
        .fill_null(-1)
        .to_numpy()[words.codes]
    )
    word_positions = np.flatnonzero(term_ids >= 0)
    return word_positions, term_ids[word_positions].astype(np.int64)


def _has_value_within_tolerance(
    sorted_values: np.ndarray, targets: np.ndarray, tolerance: int
) -> np.ndarray:
    return np.searchsorted(sorted_values, targets - tolerance) < np.searchsorted(
        sorted_values, targets + tolerance, side="right"
    )


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(_SEPARATORS_TO_SPACE).split()


def _find_phrase_span(phrase: list[bytes], words: list[bytes]) -> range:
    for start in range(len(words)):
        if phrase and words[start : start + len(phrase)] == phrase:
            return range(start, start + len(phrase))
    raise ValueError(
        f"the key phrase {b' '.join(phrase).decode()!r} is empty or not part of its template"
    )
