"""Queries that run each operator on a full table, as `(spark, data_dir) -> DataFrame`.

Large outputs, such as token lists and deduplicated texts, are reported as SHA-256 digests so that
runs are cheap to compare. Call the operators directly to get the full outputs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidwright.llm import (
    bpe,
    decontamination,
    language_model,
    licenses,
    near_duplicates,
    neighbours,
    repeats,
    secret_scan,
    warc,
)
from bidwright.llm.minhash import SimilaritySettings
from bidwright.llm.tables import read_table
from bidwright.llm.toxicity import ToxicityModel
from bidwright.sources.scratch import new_shared_path

TOKENIZER_FILE = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back the record metadata."""
    path = new_shared_path(spark, "archives")
    warc.write_records(
        warc.build_page_records(read_table(spark, data_dir, "pages")), path
    )

    def parse_page_id(column_name: str) -> Column:
        return F.replace(column_name, F.lit(warc.PAGE_ID_PREFIX)).cast("bigint")

    def resolve_payload_field(computed_column: str, declared_column: str) -> Column:
        is_response = F.col("record_type") == "response"
        return (
            F.when(is_response, F.col(computed_column))
            .otherwise(F.col(declared_column))
            .alias(declared_column)
        )

    records = warc.read_chunks(spark, path).filter("is_last")
    return records.select(
        parse_page_id("record_id").alias("page_id"),
        resolve_payload_field("bytes_so_far", "payload_bytes"),
        resolve_payload_field("digest_so_far", "payload_digest"),
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document; return its token count and digests of the ids and text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, bpe.BytePairCodec.load(TOKENIZER_FILE)).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 matches for every 50th embedding, in fixed point with scale 256."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.filter(neighbours.is_finite_vector("embedding"))
    fixed_point = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = vectors.withColumn("embedding", fixed_point)
    return neighbours.top_k_join(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 100-byte substrings and summarise the result for each document."""
    return repeats.remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), length=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a similarity of at least 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicates(
        docs, SimilaritySettings(shingle_words=3, threshold=0.85)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on an 80% split."""
    docs = read_table(spark, data_dir, "documents")
    scores = language_model.train_and_score(
        docs, _fold(5) != 1, new_shared_path(spark, "trigrams")
    )
    is_held_out = (~F.col("is_training")).alias("held_out")
    return scores.select(
        "doc_id", is_held_out, *scores.drop("doc_id", "is_training").columns
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on the labels of a 75% split."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _fold(4) == 2
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of fixed-pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(*kinds: str) -> Column:
        spans = F.transform(
            filter_by_kind(*kinds), lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.concat_ws(",", spans)

    pattern_kinds = secret_scan.PATTERN_KINDS
    return secret_scan.with_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(*pattern_kinds), 256).alias("base_sha256"),
        format_spans(*secret_scan.KINDS).alias("spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence declared in each document, if any."""
    detected_licenses = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return detected_licenses.withColumn("families", F.concat_ws(",", "families"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains the item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark)


def _fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
