"""Preprocessing pipeline that converts raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the input columns. Handling of nulls, empty and long texts, duplicate rows, empty tables and extra
columns follows the underlying operators.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunerank.llm import bpe
from tunerank.llm.credentials import redact_secrets
from tunerank.llm.jaccard_join import drop_near_duplicates
from tunerank.llm.queries import fit_toxicity, read, training_mixture
from tunerank.llm.vocabulary import Vocabulary
from tunerank.operators.lineage import scratch_scope

# Spark's default batch sizes suit small rows. With full documents they use hundreds of megabytes per task.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def _use_small_batches(spark: SparkSession) -> None:
    """Apply ``BATCH_SETTINGS`` without overriding values explicitly set on the session."""
    for key, value in BATCH_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``. Null text is scored as empty."""
    _use_small_batches(spark)
    return fit_toxicity(spark, docs, sf_dir).keep_clean(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping each group's lowest ``doc_id``. Keep all blank texts; drop null IDs."""
    _use_small_batches(spark)
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` for modified texts. All rows are preserved."""
    return redact_secrets(docs, length="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to meet per-source targets. Repeated rows keep their ``doc_id``."""
    return training_mixture(docs).rows()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``(doc_id, lang, source, token_ids, n_tokens)`` for every row. Null text produces no tokens."""
    _use_small_batches(spark)
    encoded_df = docs.select(
        "doc_id", "lang", "source", bpe.encode("text", Vocabulary()).alias("token_ids")
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_copies),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    The session configuration is restored on exit.
    """
    unset_keys = [key for key in BATCH_SETTINGS if spark.conf.get(key, None) is None]
    docs = read(spark, sf_dir, "documents")
    try:
        for _, stage in STAGES:
            with scratch_scope(spark) as materialize:
                docs = materialize(stage(spark, docs, sf_dir))
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    return docs
