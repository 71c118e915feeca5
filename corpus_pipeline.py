"""From raw documents to a training mixture, in five stages.

Each stage takes (spark, docs, base), where ``base`` is the folder with the
tables of labels and benchmark items, and returns what the next one works on.
``run`` writes every stage's result as Parquet to the shared scratch folder, so
that a stage starts from files whatever happened to the executors before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.llm import decontamination, mixing, ngram_jaccard, secrets, toxicity
from quayside.llm.storage import stored


def remove_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the compression classifier finds toxic go."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{base}/labels.parquet"))


def remove_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return ngram_jaccard.one_of_each_group(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{base}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Secrets are masked; their documents stay."""
    return secrets.mask_secrets(docs)


def weigh(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Each remaining document gets the rate at which a training run should use it; its text and other columns stay."""
    labels = spark.read.parquet(f"{base}/labels.parquet")
    return mixing.mix_to_weights(docs, mixing.quality_domains(labels), mixing.QUALITY_WEIGHTS)


STAGES = [
    ("toxicity", remove_toxic),
    ("n-gram Jaccard join", remove_copies),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("secret scans", mask_secrets),
    ("mixing to target weights", weigh),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under ``base``."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
