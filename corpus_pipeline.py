"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and resample.

Each stage takes the previous stage's output and the corpus directory. All stages preserve extra columns, return
empty output for empty input, and process texts without truncation. Rows with null or duplicate IDs are evaluated
by their text; only near-duplicate removal uses the ID, and it keeps one copy of exact duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from wayfolk.llm.corpus import read_table
from wayfolk.llm.decontamination import drop_contaminated
from wayfolk.llm.jobs import MIX_OPTIONS
from wayfolk.llm.mixing import apply_mix, plan_mix
from wayfolk.llm.near_duplicates import drop_near_duplicates
from wayfolk.llm.quality import drop_low_quality, fit_quality_model
from wayfolk.llm.secret_scan import redact_secrets
from wayfolk.sources import Outputs
from wayfolk.sources.scratch import passing_scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null and blank texts, using a classifier fitted on the corpus labels."""
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_low_quality(docs, model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (five-word shingle Jaccard similarity >= 0.8), keeping the smallest ID per cluster.

    Rows with a null ID or no words are retained.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item. Null and blank texts are retained."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` to match. No rows are dropped, and rows without secrets are unchanged."""
    return redact_secrets(docs, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, dropping blank texts.

    Each document appears at most twice, with its copies numbered in ``copy``.
    """
    return apply_mix(docs, plan_mix(docs, **MIX_OPTIONS))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet under the stage name and reading it back."""
    outputs = Outputs(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with passing_scratch(spark):
            docs = outputs.table(name).replace(stage(spark, docs, sf_dir))
    return docs
