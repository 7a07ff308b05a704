"""Queries that apply each operator to a full table in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunerank.llm import bpe, sentence_pieces
from tunerank.llm.credentials import STRONG_DETECTORS, scan_secrets
from tunerank.llm.embedding_dedup import cluster_embeddings
from tunerank.llm.exact_search import top_k_search
from tunerank.llm.jaccard_join import cluster_by_jaccard
from tunerank.llm.license_templates import NAMES, TEMPLATES
from tunerank.llm.licenses import scan_licenses
from tunerank.llm.mixing import Mixture, round_robin_weights
from tunerank.llm.periodic_runs import RUN_FIELDS, longest_run, periodic_runs
from tunerank.llm.piece_model import PieceModel
from tunerank.llm.token_counts import count_tokens
from tunerank.llm.token_files import write_token_files
from tunerank.llm.toxicity import ToxicityFilter
from tunerank.llm.vectors import quantize
from tunerank.llm.vocabulary import Vocabulary
from tunerank.operators.lineage import scratch_path
from tunerank.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set used to measure accuracy."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def fit_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityFilter:
    """Fit the toxicity filter on the labels outside the holdout set."""
    return ToxicityFilter(docs, read(spark, data_dir, "labels").filter(~is_held_out()))


def training_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture 1.5 times the corpus size, with round-robin source weights of 3, 1, 2 and at most two epochs."""
    return Mixture(docs, round_robin_weights((3, 1, 2)), share=1.5, max_epochs=2)


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Find the top ``k`` neighbours of every 20th embedding by inner product, after quantizing to steps of 1/64."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("weights")
    )
    hits = top_k_search(vectors.filter("vec_id % 20 = 0"), vectors, k, key="vec_id")
    return hits.withColumnRenamed("id", "vec_id")


def bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded text."""
    tokenized = read(spark, data_dir, "documents").withColumn(
        "bpe", bpe.encode_and_decode("text", Vocabulary(tokenizer))
    )
    return tokenized.selectExpr(
        "doc_id",
        "length(bpe.ids) DIV 4 AS n_tokens",
        "sha2(bpe.ids, 256) AS ids_sha256",
        "sha2(bpe.decoded, 256) AS decoded_sha256",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's strong secret matches (counts by kind and a digest) and all ``kind:start:end`` spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    strong_kinds = [detector.kind for detector in STRONG_DETECTORS]
    return scan_secrets(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def token_file_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str | None = None,
    eos_id: int = 2,
) -> DataFrame:
    """Write the corpus as token files, then read them back to report each document's offset, length and checksum."""
    docs = read(spark, data_dir, "documents")
    token_files = write_token_files(
        docs, output_dir or scratch_path(spark), Vocabulary(tokenizer), eos_id
    )
    return token_files.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count at a Jaccard threshold of 0.8 on 5-word shingles."""
    return cluster_by_jaccard(read(spark, data_dir, "documents")).selectExpr(
        "*", "doc_id = class_id AS kept"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mixture, with its source's size and target."""
    report = training_mixture(read(spark, data_dir, "documents")).report()
    return report.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def document_lengths(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 512
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context window of ``limit`` tokens."""
    counts = count_tokens(read(spark, data_dir, "documents"), Vocabulary(tokenizer))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and connected component within its label, at a cosine threshold of 0.98."""
    clusters = cluster_embeddings(
        read(spark, data_dir, "embeddings"), 0.98, within="label"
    )
    return clusters.selectExpr("*", "vec_id = component_id AS kept")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions a licence family, plus the labels and top score of all licence matches."""
    name_ids = [TEMPLATES.index(template) for template in NAMES]
    scanned = scan_licenses(read(spark, data_dir, "documents"))
    return scanned.withColumn(
        "named", F.filter("matches", lambda match: match["template"].isin(name_ids))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(named)) AS n_base",
        "array_min(named.start) AS first_word",
        "array_max(named.start) AS last_word",
        "array_join(array_sort(array_distinct(named.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and its predictions at 0.5 and at the language-specific threshold."""
    docs = read(spark, data_dir, "documents")
    scored = fit_toxicity(spark, docs, data_dir).judge(docs)
    held_out = is_held_out("doc.doc_id").alias("held_out")
    predicted = F.expr("int(score >= 0.5D) AS predicted")
    return scored.select(
        "doc.doc_id", held_out, "score", predicted, "threshold", "rejected"
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count and longest run, with digests of all runs and the collapsed text."""
    doc_runs = docs.select("doc_id", periodic_runs("text").alias("found")).select(
        "doc_id", "found.*"
    )
    lines = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", *(run[name] for name in RUN_FIELDS)),
    )
    return doc_runs.withColumn("longest", longest_run("runs")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length DIV longest.period AS exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def piece_digests(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    tokenized = sentence_pieces.round_trip("text", PieceModel(model_path)).alias(
        "coded"
    )
    return (
        read(spark, data_dir, "documents")
        .select("doc_id", tokenized)
        .selectExpr(
            "doc_id",
            "bigint(size(coded.ids)) AS n_tokens",
            "sha2(array_join(CAST(coded.ids AS array<string>), ','), 256) AS ids_sha256",
            "sha2(coded.decoded, 256) AS decoded_sha256",
        )
    )
