"""Pipeline from raw documents to training sequences: toxicity filtering, deduplication, secret redaction and packing.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every stage except the last
preserves its input columns, and empty input always produces empty output. Null text is treated as an empty string, and
long texts are not truncated. Rows with a null ``doc_id`` cannot be grouped, so both deduplication stages keep them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vitalgrid.llm import exact_dedup, jobs, secret_scan, simhash, toxicity
from vitalgrid.sources.scratch import materialize_stages


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the documents and labels in ``sf_dir``."""
    return toxicity.drop_toxic(
        docs, jobs.train_toxicity_model(spark, sf_dir), jobs.DECISION_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the largest ``doc_id`` per group. Identical rows collapse to one."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest ``doc_id`` per connected component. Identical rows collapse to one."""
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. No rows are dropped."""
    return secret_scan.redact_secrets(docs, jobs.build_secret_scanner())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into training sequences and return one row per piece."""
    return jobs.build_sequence_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    stages = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return materialize_stages(jobs.read_table(spark, sf_dir, "documents"), stages)
