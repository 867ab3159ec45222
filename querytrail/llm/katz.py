"""Score texts with a Katz backoff language model that is trained on the corpus and sharded in proportion to its size.

Good-Turing discounting is applied to counts up to ``discount_threshold``. Each context's discounted mass is
redistributed to the words never seen after it, in proportion to their lower-order probability, and its backoff weight
normalizes the distribution to exactly 1. The discounted unigram mass is the probability of an out-of-vocabulary word.
No n-grams are pruned.

Texts are split on ASCII whitespace, with A-Z lowercased, and terminated by an end token, which also pads the context
before the first word. Words are identified by 64-bit hashes. A null or empty text yields only the end token, and long
texts are not truncated. Rows with null or duplicate IDs are trained on and scored like any other. Other columns are
ignored. A model trained on no rows has an empty vocabulary and assigns probability 1 to every text.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, astuple, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, when

from querytrail.folders import Folder
from querytrail.llm.batches import TokenizedTexts, lengths_to_offsets, slices
from querytrail.llm.frames import flat_map_rows, create_local_dataframe, stored
from querytrail.llm.sharded_tables import (
    TableLayout,
    ShardedTable,
    aggregate_to_shards,
    map_with_lookups,
    distinct,
    serialize_records,
    serialize_vectors,
    sum_by_key,
    deserialize_records,
    deserialize_vectors,
)
from querytrail.scratch import temporary_folder

PART_BYTES = 6 * 2**20

_UNKNOWN, _END, _FIRST_WORD = 0, 1, 2

# Discounts and probabilities are summed in fixed point with these units, so results do not depend on summation order.
_COUNT_UNIT = 2.0**-20
_PROBABILITY_UNIT = 2.0**-62


@dataclass(frozen=True)
class CorpusEstimates:
    """Corpus-level statistics. ``freed[n - 1][c]`` is the discount subtracted from an n-gram with count c."""

    train_tokens: int
    distinct_tokens: int
    freed_by_words: float
    freed: list[list[float]]

    def freed_from(self, order: int, counts: np.ndarray) -> np.ndarray:
        return np.take(self.freed[order - 1], counts, mode="clip")

    def probabilities(self, lookups: list[np.ndarray]) -> np.ndarray:
        """Compute Katz probabilities for a batch of n-grams from the table values for their ``_build_lookup_keys``."""
        order = (len(lookups) + 1) // 2
        counts = lookups[-1][0]
        if order == 1:
            denominator, unseen_prob = _compute_denominator_and_backoff_mass(
                self.train_tokens, self.freed_by_words
            )
        else:
            denominator, backoff = lookups[-2]
            unseen_prob = np.where(
                denominator > 0, backoff.view(np.float64), 1.0
            ) * self.probabilities(lookups[:-2])
        return np.where(
            counts > 0,
            (counts - self.freed_from(order, counts)) / np.maximum(denominator, 1),
            unseen_prob,
        )


@dataclass(frozen=True)
class KatzModel:
    """A trained Katz backoff model.

    ``vocabulary`` maps word hashes to IDs. ``tables`` holds the unigram counts, followed by a context table and a
    count table for each higher order.
    """

    estimates: CorpusEstimates
    vocabulary: ShardedTable
    tables: list[ShardedTable]

    def save(self, path: str) -> None:
        """Write the model to a new folder, with one partition per table."""
        tables = [self.vocabulary, *self.tables]
        for index, table in enumerate(tables):
            table.rows.write.parquet(f"{path}/tables/table={index}")
        summary = json.dumps(
            {
                "estimates": asdict(self.estimates),
                "layouts": [astuple(t.layout) for t in tables],
            }
        )
        create_local_dataframe(
            self.vocabulary.rows.sparkSession, [(summary,)], "value string"
        ).write.text(f"{path}/summary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        summary = json.loads(spark.read.text(f"{path}/summary").first().value)
        vocabulary, *tables = (
            ShardedTable(
                spark.read.parquet(f"{path}/tables/table={index}"), TableLayout(*layout)
            )
            for index, layout in enumerate(summary["layouts"])
        )
        return cls(CorpusEstimates(**summary["estimates"]), vocabulary, tables)


def train_katz(
    docs: DataFrame,
    order: int = 2,
    discount_threshold: int = 5,
    part_bytes: int = PART_BYTES,
) -> KatzModel:
    """Train a model on all n-grams in ``docs`` up to ``order``.

    Each task holds ``part_bytes`` of text or a shard of similar size.
    """
    with temporary_folder(docs.sparkSession, "katz") as folder:
        return _train(
            *_tokenize_and_build_vocabulary(docs, lit(True), part_bytes, folder),
            order,
            discount_threshold,
        )


def score_texts(
    docs: DataFrame, model: KatzModel, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, the log10 probability ``score`` and ``perplexity`` for each row.

    ``base_score`` is the log10 probability under a baseline unigram model with add-one smoothing.
    """
    with temporary_folder(docs.sparkSession, "katz") as folder:
        with temporary_folder(docs.sparkSession, "words") as word_folder:
            tokens = _assign_word_ids(
                _split_into_partitions(docs, lit(False), part_bytes, word_folder),
                model.vocabulary,
                folder,
            )
        return _score(tokens, model)


def score_corpus(
    docs: DataFrame,
    training: Column,
    order: int = 2,
    discount_threshold: int = 5,
    part_bytes: int = PART_BYTES,
) -> tuple[DataFrame, KatzModel]:
    """Train on the rows where ``training`` is true and score all rows, tokenizing the texts only once."""
    with temporary_folder(docs.sparkSession, "katz") as folder:
        tokens, vocabulary = _tokenize_and_build_vocabulary(
            docs, training, part_bytes, folder
        )
        model = _train(tokens, vocabulary, order, discount_threshold)
        return _score(tokens, model), model


def compute_good_turing_discounts(
    spectrum: list[int], discount_threshold: int
) -> list[float]:
    """Return the Katz discount to subtract from each count up to ``discount_threshold`` + 1.

    ``spectrum[c]`` is the number of n-grams that occur c times. Small or repetitive corpora can produce a discount
    ratio outside (0, 1); such counts are not discounted.
    """
    discounts = [0.0] * (discount_threshold + 2)
    threshold_mass = (discount_threshold + 1) * spectrum[discount_threshold + 1]
    for count in range(1, discount_threshold + 1):
        if spectrum[count] and spectrum[1] > threshold_mass:
            correction = threshold_mass / spectrum[1]
            ratio = (
                (count + 1) * spectrum[count + 1] / (count * spectrum[count])
                - correction
            ) / (1 - correction)
            if _COUNT_UNIT < ratio < 1:
                discounts[count] = (
                    round(count * (1 - ratio) / _COUNT_UNIT) * _COUNT_UNIT
                )
    return discounts


class _TokenPartition(NamedTuple):
    """A dictionary-encoded partition of whole texts.

    ``codes`` concatenates texts of the given ``lengths`` as indices into the partition-local ``entries``. Entries
    start as word hashes. After word IDs are assigned, they are sorted token IDs and each text has an end token.
    """

    entries: np.ndarray
    ids: np.ndarray
    has_id: np.ndarray
    trains: np.ndarray
    lengths: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, payload: bytes) -> _TokenPartition:
        return cls(*deserialize_vectors(payload))

    def training_codes(self) -> np.ndarray:
        return self.codes[np.repeat(self.trains > 0, self.lengths)]

    def ngrams(self, codes: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams in ``codes`` and the index of the n-gram ending at each token."""
        ngrams = np.full((order, len(codes)), _END)
        ngrams[-1] = codes
        for field in reversed(range(order - 1)):
            np.copyto(
                ngrams[field, 1:], ngrams[field + 1, :-1], where=codes[:-1] != _END
            )
        ngrams, inverse = distinct(ngrams)
        return self.entries.take(ngrams), inverse


def _tokenize_and_build_vocabulary(
    docs: DataFrame, training: Column, part_bytes: int, folder: Folder
) -> tuple[DataFrame, ShardedTable]:
    """Return all texts as partitions of token IDs, along with the vocabulary of the training texts."""
    with temporary_folder(docs.sparkSession, "words") as word_folder:
        words = _split_into_partitions(docs, training, part_bytes, word_folder)
        vocabulary = _build_vocabulary(
            words,
            shards=1 + (words.agg(F.sum("text_bytes")).first()[0] or 0) // part_bytes,
        )
        return _assign_word_ids(words, vocabulary, folder), vocabulary


def _train(
    tokens: DataFrame, vocabulary: ShardedTable, order: int, discount_threshold: int
) -> KatzModel:
    if order < 1:
        raise ValueError("order must be positive")
    counts = [
        _count_ngrams(tokens, TableLayout(vocabulary.layout.shards, n, 1))
        for n in range(1, order + 1)
    ]
    spectra = [
        _compute_frequency_spectrum(table, discount_threshold + 1) for table in counts
    ]
    discounts = [
        compute_good_turing_discounts(spectrum, discount_threshold)
        for _, _, spectrum in spectra
    ]
    train_tokens, distinct_tokens, unigram_spectrum = spectra[0]
    estimates = CorpusEstimates(
        train_tokens,
        distinct_tokens,
        float(np.dot(discounts[0], unigram_spectrum)),
        discounts,
    )
    tables = counts[:1]
    for table in counts[1:]:
        tables = [*tables, _build_context_table(table, tables, estimates), table]
    return KatzModel(estimates, vocabulary, tables)


def _score(tokens: DataFrame, model: KatzModel) -> DataFrame:
    estimates = model.estimates
    order = len(model.estimates.freed)

    def get_lookup_keys(payload: bytes) -> list[np.ndarray]:
        part = _TokenPartition.of(payload)
        return _build_lookup_keys(part.ngrams(part.codes, order)[0])

    def score_partition(row: tuple, lookup_fn: Callable) -> Iterator[tuple]:
        part = _TokenPartition.of(row.payload)
        ngrams, inverse = part.ngrams(part.codes, order)
        lookups = lookup_fn(_build_lookup_keys(ngrams))
        counts = lookups[0][0]
        base_scores = np.log10(
            (counts + 1) / (estimates.train_tokens + estimates.distinct_tokens + 1)
        )
        ngram_stats = (
            np.sign(counts),
            base_scores,
            np.log10(estimates.probabilities(lookups)),
        )
        sums = [
            np.add.reduceat(
                values[inverse], lengths_to_offsets(part.lengths)[:-1]
            ).tolist()
            for values in ngram_stats
        ]
        return zip(
            np.where(part.has_id, part.ids, None).tolist(), part.lengths.tolist(), *sums
        )

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    scores = stored(
        map_with_lookups(tokens, model.tables, get_lookup_keys, score_partition, schema)
    )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _split_into_partitions(
    docs: DataFrame, training: Column, part_bytes: int, folder: Folder
) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, part_bytes):
            words = TokenizedTexts.of(batch["text"])
            ids = batch["doc_id"]
            flags = np.asarray(ids.is_valid()), np.asarray(
                batch["trains"].fill_null(False)
            )
            part = _TokenPartition(
                words.hashes().view(np.int64),
                ids.fill_null(0).to_numpy(),
                *flags,
                words.counts,
                words.codes,
            )
            yield pa.record_batch(
                {
                    "text_bytes": [batch["text"].nbytes],
                    "payload": [serialize_vectors(*part)],
                }
            )

    texts = docs.select(col("doc_id").cast("long"), "text", training.alias("trains"))
    parts = texts.mapInArrow(tokenize_batches, "text_bytes long, payload binary")
    return stored(parts.withColumn("part", monotonically_increasing_id()), folder)


def _build_vocabulary(words: DataFrame, shards: int) -> ShardedTable:
    """Map each training word's hash to an ID. Each shard assigns its own IDs in order of descending word frequency."""

    def count_words(payload: bytes) -> np.ndarray:
        part = _TokenPartition.of(payload)
        counts = np.bincount(part.training_codes(), minlength=len(part.entries))
        return np.array([part.entries, counts]).compress(counts > 0, axis=1)

    def assign_ids(shard: int, counts: np.ndarray) -> np.ndarray:
        return (
            _FIRST_WORD
            + np.argsort(np.argsort(-counts, kind="stable")) * shards
            + shard
        )

    return aggregate_to_shards(
        words, count_words, TableLayout(shards, 1, 1), assign_ids
    )


def _assign_word_ids(
    words: DataFrame, vocabulary: ShardedTable, folder: Folder
) -> DataFrame:
    def get_word_hashes(payload: bytes) -> list[np.ndarray]:
        return [next(deserialize_vectors(payload))[None]]

    def encode_partition(row: tuple, lookup_fn: Callable) -> Iterator[tuple]:
        part = _TokenPartition.of(row.payload)
        (token_ids,), inverse = distinct(
            np.hstack([[[_UNKNOWN, _END]], *lookup_fn([part.entries[None]])])
        )
        codes = np.insert(
            inverse[_FIRST_WORD:][part.codes], np.cumsum(part.lengths), _END
        )
        yield row.part, serialize_vectors(
            *part._replace(entries=token_ids, lengths=part.lengths + 1, codes=codes)
        )

    return stored(
        map_with_lookups(
            words,
            [vocabulary],
            get_word_hashes,
            encode_partition,
            "part long, payload binary",
        ),
        folder,
    )


def _build_lookup_keys(ngrams: np.ndarray) -> list[np.ndarray]:
    """Return the lookup keys for the n-grams, in the same order as the model's tables."""
    higher_orders = [
        (ngrams[-order:-1], ngrams[-order:]) for order in range(2, len(ngrams) + 1)
    ]
    return [
        ngrams[-1:],
        *(keys for context_and_ngram in higher_orders for keys in context_and_ngram),
    ]


def _count_ngrams(tokens: DataFrame, layout: TableLayout) -> ShardedTable:
    def count_partition_ngrams(payload: bytes) -> np.ndarray:
        part = _TokenPartition.of(payload)
        ngrams, inverse = part.ngrams(part.training_codes(), layout.key_fields)
        return np.vstack([ngrams, np.bincount(inverse)])

    return aggregate_to_shards(tokens, count_partition_ngrams, layout)


def _compute_frequency_spectrum(
    table: ShardedTable, max_count: int
) -> tuple[int, int, list[int]]:
    """Return a table's total count, its number of distinct n-grams, and its counts of counts up to ``max_count``."""
    num_fields = table.layout.key_fields + 1

    def compute_histogram(shard: tuple) -> Iterator[tuple]:
        return zip(
            *(
                values.tolist()
                for values in np.unique(
                    deserialize_records(shard.payload, num_fields)[-1],
                    return_counts=True,
                )
            )
        )

    count, ngrams = col("count"), col("ngrams")
    spectrum = [F.sum(when(count == value, ngrams)) for value in range(max_count + 1)]
    sums = flat_map_rows(table.rows, compute_histogram, "count long, ngrams long").agg(
        F.sum(count * ngrams), F.sum(ngrams), *spectrum
    )
    total, num_distinct, *spectrum = (value or 0 for value in sums.first())
    return total, num_distinct, spectrum


def _build_context_table(
    counts: ShardedTable, lower_tables: list[ShardedTable], estimates: CorpusEstimates
) -> ShardedTable:
    """Compute the denominator and backoff weight for each n-gram context in ``counts``."""
    order = counts.layout.key_fields

    def get_suffix_keys(payload: bytes) -> list[np.ndarray]:
        return _build_lookup_keys(deserialize_records(payload, order + 1)[1:-1])

    def sum_masses(shard: tuple, lookup_fn: Callable) -> Iterator[tuple]:
        *context, _, count = ngrams = deserialize_records(shard.payload, order + 1)
        discounts = estimates.freed_from(order, count) / _COUNT_UNIT
        seen_mass = np.rint(
            estimates.probabilities(lookup_fn(_build_lookup_keys(ngrams[1:-1])))
            / _PROBABILITY_UNIT
        )
        records = np.array(
            [*context, count, discounts.astype(np.int64), seen_mass.astype(np.int64)]
        )
        yield shard.part, *serialize_records(sum_by_key(records, order - 1))

    def compute_weights(shard: int, sums: np.ndarray) -> np.ndarray:
        total, discounts, seen_mass = sums
        denominator, backoff_mass = _compute_denominator_and_backoff_mass(
            total, discounts * _COUNT_UNIT
        )
        unseen_mass = (
            np.maximum(round(1 / _PROBABILITY_UNIT) - seen_mass, 1) * _PROBABILITY_UNIT
        )
        return np.array([denominator, (backoff_mass / unseen_mass).view(np.int64)])

    layout = TableLayout(counts.layout.shards, order - 1, 2)
    with temporary_folder(counts.rows.sparkSession, "masses") as folder:
        partial_sums = stored(
            map_with_lookups(
                counts.rows,
                lower_tables,
                get_suffix_keys,
                sum_masses,
                "part long, payload binary",
            ),
            folder,
        )
        return aggregate_to_shards(
            partial_sums,
            lambda payload: deserialize_records(payload, order + 2),
            layout,
            compute_weights,
            summed_fields=3,
        )


def _compute_denominator_and_backoff_mass(
    total: np.ndarray | int, discount: np.ndarray | float
) -> tuple:
    """Return the denominator for a context's counts and the probability mass reserved for unseen words.

    A context with no discounted counts would reserve no mass, so it gets a pseudocount of one for unseen words.
    """
    pseudocount = discount == 0
    return total + pseudocount, (discount + pseudocount) / (total + pseudocount)
