"""Tests for the Katz backoff model against a recursive in-memory reference, and for its sharded tables."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import col

from querytrail.llm import queries
from querytrail.llm.katz import (
    KatzModel,
    compute_good_turing_discounts,
    score_corpus,
    score_texts,
    train_katz,
)
from querytrail.llm.sharded_tables import (
    serialize_records,
    sum_by_key,
    deserialize_records,
)
from tests.builders import in_order, values
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, tokenize_words

END_TOKEN = " end"


def generate_zipf_texts(seed, count):
    rng = random.Random(seed)
    lengths = [rng.randrange(40) for _ in range(count)]
    return [
        (100 + n, " ".join(f"w{int(rng.paretovariate(0.45))}" for _ in range(k)))
        for n, k in enumerate(lengths)
    ]


def extract_ngrams(text, order):
    tokens = [END_TOKEN] * (order - 1) + tokenize_words(text) + [END_TOKEN]
    return list(zip(*(tokens[shift:] for shift in range(order))))


class ReferenceKatzModel:
    def __init__(self, rows, order, k=5):
        self.order = order
        self.followers = defaultdict(Counter)
        self.ratio = {}
        for n in range(1, order + 1):
            counts = Counter(
                ngram for _, text in rows for ngram in extract_ngrams(text, n)
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            count_of_counts = Counter(counts.values())
            correction = (k + 1) * count_of_counts[k + 1] / count_of_counts[1]
            for r in filter(count_of_counts.get, range(1, k + 1)):
                ratio = (
                    (r + 1) * count_of_counts[r + 1] / count_of_counts[r] / r
                    - correction
                ) / (1 - correction)
                self.ratio[n, r] = ratio if 0 < ratio < 1 and correction < 1 else 1

    @cache
    def seen(self, context):
        counts = self.followers[context]
        discounted = {
            word: count * self.ratio.get((len(context) + 1, count), 1)
            for word, count in counts.items()
        }
        return {
            word: count / (counts.total() + (discounted == counts))
            for word, count in discounted.items()
        }

    @cache
    def backoff(self, context):
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in self.seen(context))
            if context
            else 0
        )
        return (1 - sum(self.seen(context).values())) / (1 - lower_order_mass)

    def probability(self, context, word):
        if word in self.seen(context):
            return self.seen(context)[word]
        return self.backoff(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def score(self, text):
        return sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in extract_ngrams(text, self.order)
        )


def assert_scores_match_reference(reference_model, spark, model, rows):
    actual = values(
        score_texts(documents(spark, rows), model, part_bytes=3000),
        "doc_id",
        "n_tokens",
        "score",
    )
    expected = in_order(
        (doc_id, len(tokenize_words(text)) + 1, reference_model.score(text))
        for doc_id, text in rows
    )
    assert actual == [(*row[:2], pytest.approx(row[2], rel=1e-5)) for row in expected]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_across_parts_and_shards(spark, order):
    train_rows = generate_zipf_texts(0, 300)
    model = train_katz(documents(spark, train_rows), order, part_bytes=3000)
    assert model.vocabulary.layout.shards > 5 and all(map(any, model.estimates.freed))
    assert_scores_match_reference(
        ReferenceKatzModel(train_rows, order),
        spark,
        model,
        train_rows[:50] + generate_zipf_texts(1, 100),
    )


def test_probabilities_sum_to_one_for_each_context(spark):
    model = train_katz(documents(spark, generate_zipf_texts(0, 300)), order=3)
    tables = []
    for table in model.tables:
        keys = table.layout.key_fields
        records = deserialize_records(
            bytes(table.rows.first().payload), keys + table.layout.value_fields
        )
        tables.append(
            {tuple(record[:keys]): record[keys:] for record in records.T.tolist()}
        )
    word_ids = [0, *(word_id for (word_id,) in tables[0])]
    for u, v in [*list(tables[3])[::40], (0, 0), (0, 2), (2, 0)]:
        keys = [[(w,), (v,), (v, w), (u, v), (u, v, w)] for w in word_ids]
        entries = [
            [table.get(word_keys[n], [0] * (1 + n % 2)) for word_keys in keys]
            for n, table in enumerate(tables)
        ]
        assert model.estimates.probabilities(
            list(map(np.transpose, entries))
        ).sum() == pytest.approx(1, abs=1e-12)


def test_score_corpus_matches_training_on_subset_then_scoring(spark):
    docs_df = documents(spark, generate_zipf_texts(0, 200) + EDGE_CASE_DOCUMENTS[:-1])
    is_train = col("doc_id") < 250
    scores_df, _ = score_corpus(docs_df, is_train, part_bytes=3000)
    assert values(scores_df) == values(
        score_texts(docs_df, train_katz(docs_df.filter(is_train)))
    )


def test_total_discount_equals_singleton_count():
    count_of_counts = [0, 1000, 300, 150, 90, 60, 40]
    assert np.dot(
        compute_good_turing_discounts(count_of_counts, 5), count_of_counts
    ) == pytest.approx(1000)
    assert compute_good_turing_discounts([0, 0, 0, 0, 0, 0, 9], 5) == [0] * 7


def test_reloaded_model_matches_reference_on_edge_cases(spark, tmp_path):
    train_rows = [*EDGE_CASE_DOCUMENTS, *[(20, "always the same")] * 10]
    train_katz(documents(spark, train_rows)).save(str(tmp_path / "model"))
    model = KatzModel.load(spark, str(tmp_path / "model"))
    assert_scores_match_reference(
        ReferenceKatzModel(train_rows, 2),
        spark,
        model,
        [*EDGE_CASE_DOCUMENTS, (21, "always one unheard-of word")],
    )


def test_empty_model_treats_all_tokens_as_out_of_vocabulary(spark):
    model = train_katz(documents(spark, []))
    assert values(score_texts(documents(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0, 0, 1)
    ]


def test_outperforms_add_one_smoothing_on_held_out_texts(spark, corpora):
    held_out_df = queries.language_model_scores(spark, corpora["given"]).filter(
        "held_out"
    )
    score, base_score = held_out_df.groupBy().sum("score", "base_score").first()
    assert base_score < score < 0


def test_serialization_round_trips_int64_range_across_splits():
    records = np.array(
        [[0, 127, 128, 2**14, -1, 2**63 - 1, -(2**63)], [1, 0, 2**35, 5, 6, 0, 300]]
    )
    payloads = serialize_records(records, np.array([0, 2, 2, 7]))
    assert [deserialize_records(payload, 2).shape[1] for payload in payloads] == [
        2,
        0,
        5,
    ]
    assert np.array_equal(
        np.hstack([deserialize_records(payload, 2) for payload in payloads]), records
    )


def test_sum_by_key_distinguishes_composite_keys_wider_than_64_bits():
    records = np.array(
        [[2**40, 1, 2**40, 2**40], [2**41, 2**41, 3, 2**41], [1, 10, 100, 1000]]
    )
    assert sum_by_key(records, 2).tolist() == [
        [1, 2**40, 2**40],
        [2**41, 3, 2**41],
        [10, 100, 1001],
    ]
