"""A five-stage pipeline that turns raw documents into a tokenized training corpus.

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's full output. All but the
last preserve the input columns. `sf_dir` also contains the `labels` and `benchmark` tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.llm import bpe, decontamination, near_duplicates, secret_scan
from bidwright.llm.queries import TOKENIZER_FILE, TOXICITY_THRESHOLD
from bidwright.llm.runtime import unique_column_name
from bidwright.llm.tables import read_table
from bidwright.llm.toxicity import ToxicityModel
from bidwright.sources.scratch import new_shared_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on the labels. Null and empty texts are kept."""
    model = ToxicityModel.fit(docs, read_table(spark, sf_dir, "labels"))
    return model.drop_toxic(docs, TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster with at least 80% five-word shingle similarity.

    Texts with no words and rows with a null id are always kept. Duplicate ids are reduced to one row.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in `text` and recompute `n_chars` for modified rows. No rows are dropped."""
    original_col = unique_column_name(docs, "original")
    redacted_df = secret_scan.redact_secrets(
        docs.withColumn(original_col, F.col("text"))
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("text") != F.col(original_col), F.length("text"))
        redacted_df = redacted_df.withColumn(
            "n_chars", n_chars.otherwise(F.col("n_chars"))
        )
    return redacted_df.drop(original_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, `token_ids`, token count and SHA-256 hash of the decoded text.

    Null and empty texts produce no tokens.
    """
    return bpe.round_trip(docs, bpe.BytePairCodec.load(TOKENIZER_FILE)).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to the shared directory."""
    output_dir = new_shared_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
