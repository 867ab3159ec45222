"""Production-configured operators that read each input from a ``<name>.parquet`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    size,
)

from querytrail.llm import (
    decontamination,
    jaccard_join,
    katz,
    licenses,
    packing,
    quality,
    sharding,
    top_k,
    url_filter,
)
from querytrail.llm.frames import text_key, select_texts
from querytrail.llm.license_templates import FAMILY_NAMES
from querytrail.llm.tokenizer import resolve_tokenizer_path
from querytrail.llm.url_filter import ALLOW, BLOCK, Rule

SEQUENCE_TOKENS = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
PASSING_SCORE = 0.3
SHARDS = 24
ROW_OVERHEAD_BYTES = 8
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return jaccard_join.cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def fit_quality_ranker(docs: DataFrame, data_dir: str) -> quality.Ranker:
    """Fit a ranker on the labels of ``docs``, holding out one fifth for evaluation."""
    return quality.fit_labels(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").filter(~_in_fold(0, of=5)),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label, and whether its true label was held out."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(
        docs, fit_quality_ranker(docs, data_dir), passing_score=PASSING_SCORE
    )
    predicted = col("accepted").cast("int").alias("predicted")
    return scored.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", predicted, "strength"
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Chunk documents into pieces that fit a training sequence, each with a checksum of its token ids."""
    pieces = packing.chunk_documents(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum in place of its token ids."""
    pieces = build_training_pieces(read_table(spark, data_dir, "documents"))
    return packing.pack_pieces(pieces.drop("token_ids"), SEQUENCE_TOKENS)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbors by inner product for every hundredth embedding, quantized in steps of 1/1024."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize("embedding", 1024).alias("vector")
    )
    return top_k.top_k(vectors, queries=vectors.filter(col("vec_id") % 100 == 0), k=10)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document holds a benchmark item, as it is or with other numbers, names and units."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.build_contamination_report(docs, benchmark)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by byte size. Identical texts share a shard."""
    doc_metadata = select_texts(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (octet_length("text").cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(col("text").cast("binary")).alias("text_crc32"),
        text_key().alias("text_key"),
    )
    assigned = sharding.assign_shards(
        doc_metadata, SHARDS, group=col("text_key"), size=col("size")
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to its host's reputation."""
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license family mention positions, all detected licenses, and best match coverage."""

    def is_family_match(match: Column) -> Column:
        return match.template < len(FAMILY_NAMES)

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches.label)), ",")

    family_matches = F.filter("matches", is_family_match)
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(family_matches).cast("long").alias("n_base"),
        array_min(family_matches.first_word).alias("first_word"),
        array_max(family_matches.first_word).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(
            F.filter(
                "matches", lambda match: is_family_match(match) | ~match.outweighed
            )
        ).alias("labels"),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("score"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz bigram model of the corpus, with one seventh held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    scores, model = katz.score_corpus(docs, training=~held_out, order=2)
    train_tokens = lit(model.estimates.train_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` when split into ``of`` folds. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
