"""Build packed training sequences from raw documents: quality filtering, deduplication, decontamination and packing.

``sf_dir`` contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each stage processes the full output
of the previous stage, and all but the last preserve the input columns. Null text is treated as empty, long text is not
truncated, rows with a null id are processed normally, and empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from querytrail.llm import decontamination, jaccard_join, packing, quality, queries
from querytrail.llm.frames import stored
from querytrail.scratch import temporary_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality quantile that best fits the labels. Identical texts get the same outcome."""
    return quality.drop_low_quality(docs, queries.fit_quality_ranker(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the smallest id per near-duplicate cluster. Documents without words are all kept."""
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or re-parameterised."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence."""
    return packing.pack_pieces(
        queries.build_training_pieces(docs), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with temporary_folder(spark, "pipeline") as temp_dir:
        for stage in filter_stages:
            docs = stored(stage(spark, docs, sf_dir), temp_dir)
        return stored(final_stage(spark, docs, sf_dir))
