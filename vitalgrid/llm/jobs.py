"""Jobs that run the text operators on a directory of Parquet tables: ``documents``, ``labels`` and ``embeddings``.

Each job processes its entire table. Large outputs such as token ids are reported as digests so that runs or tools can
be compared cheaply. Classifier jobs flag the fold of documents that was held out from training.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    count_if,
    crc32,
    expr,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from vitalgrid.llm import (
    bpe,
    exact_dedup,
    language,
    packing,
    quality,
    search,
    secret_scan,
    simhash,
    toxicity,
)
from vitalgrid.llm.batches import TOKEN_ID_DTYPE
from vitalgrid.llm.token_files import read_token_files, write_token_files
from vitalgrid.llm.tokenizing import resolve_vocabulary_path
from vitalgrid.session import DEFAULTS
from vitalgrid.sources import files
from vitalgrid.sources.scratch import materialize, resolve_output_folder


class Fold(NamedTuple):
    """A holdout fold of the documents where ``crc32(str(doc_id)) % modulus == remainder``."""

    modulus: int
    remainder: int

    def held_out(self) -> Column:
        return (
            crc32(col("doc_id").cast("string")) % self.modulus == self.remainder
        ).alias("held_out")


LANGUAGE_FOLD = Fold(3, 1)
QUALITY_FOLD = Fold(5, 0)
TOXICITY_FOLD = Fold(4, 2)
DECISION_THRESHOLD = 0.3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
WORD_VOCABULARY = "word_bpe_49k.json"
STREAM_END_ID = 1
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_END_ID = 0
SEQUENCE_TOKENS = 2048
SECRET_VOCABULARY = "byte_bpe_50k.tiktoken"
EMBEDDING_SCALE = 1024
QUERY_EVERY = 100
NEIGHBOURS = 10
_ARROW_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read all columns of the named Parquet table from ``source_dir``.

    By default Spark sends Python batches of up to 64 MB of text, and both the JVM and the worker keep copies. To bound
    memory use, this applies the ``build_session`` Arrow batch size limit unless the session already sets one.
    """
    if spark.conf.get(_ARROW_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_MAX_BATCH_BYTES_KEY, DEFAULTS[_ARROW_MAX_BATCH_BYTES_KEY])
    return spark.read.parquet(
        files.literal(f"{str(source_dir).rstrip('/')}/{name}.parquet")
    )


def _read_training_labels(
    spark: SparkSession, source_dir: str, name: str, fold: Fold
) -> DataFrame:
    labels = read_table(spark, source_dir, "labels").where(
        ~fold.held_out() & col(name).isin(0, 1)
    )
    return labels.select("doc_id", col(name).alias("label"))


def _select_predictions(scored_df: DataFrame, fold: Fold) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select("doc_id", fold.held_out(), "score", predicted)


def _token_count() -> Column:
    return expr(f"length(ids) div {TOKEN_ID_DTYPE.itemsize}").alias("n_tokens")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate cluster."""
    groups = simhash.find_near_duplicates(
        read_table(spark, source_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the largest id and the size of each document's exact-duplicate group."""
    return exact_dedup.find_exact_duplicates(read_table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents and predict each document's language from its text."""
    docs = read_table(spark, source_dir, "documents")
    model = language.fit_language_model(docs.where(~LANGUAGE_FOLD.held_out()))
    return language.identify_languages(docs, model).select(
        "doc_id",
        LANGUAGE_FOLD.held_out(),
        col("language.lang").alias("lang_pred"),
        "language.score",
    )


def build_secret_scanner(tokenizer_dir: str | None = None) -> secret_scan.SecretScanner:
    """Build the secret scanner used by these jobs."""
    return secret_scan.SecretScanner(
        resolve_vocabulary_path(SECRET_VOCABULARY, tokenizer_dir)
    )


def document_secrets(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the pattern-based matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.find_secrets(
        read_table(spark, source_dir, "documents"), build_secret_scanner(tokenizer_dir)
    ).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ],
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def token_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token ids to files as a single stream, then read them back and report each document's position."""
    path = f"{resolve_output_folder(spark, output_dir)}/tokens"
    vocabulary_path = resolve_vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    write_token_files(
        read_table(spark, source_dir, "documents"), path, vocabulary_path, STREAM_END_ID
    )
    tokens_df = read_token_files(spark, path)
    return tokens_df.select(
        "doc_id", "start", _token_count(), crc32("ids").alias("ids_crc32")
    )


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of each piece of ``docs``, with a checksum in place of its token ids."""
    pieces = packing.split_documents(
        docs,
        resolve_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir),
        PIECE_END_ID,
        SEQUENCE_TOKENS,
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few training sequences as possible and report each piece's position."""
    return build_sequence_layout(
        read_table(spark, source_dir, "documents"), tokenizer_dir
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a quality model on four fifths of the labels and score each document from its text and ``n_chars``."""
    docs = read_table(spark, source_dir, "documents")
    labels = _read_training_labels(spark, source_dir, "quality", QUALITY_FOLD)
    model = quality.fit_quality_model(docs, labels, metadata=["n_chars"])
    return _select_predictions(quality.score_quality(docs, model), QUALITY_FOLD)


def token_round_trips(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report digests of the token ids and the decoded text."""
    vocabulary_path = resolve_vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    encoded_df = bpe.encode_texts(
        read_table(spark, source_dir, "documents"), vocabulary_path
    )
    return bpe.decode_ids(encoded_df, vocabulary_path).select(
        "doc_id",
        _token_count(),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def train_toxicity_model(
    spark: SparkSession, source_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model, excluding the holdout fold. Negative labels are only used to estimate the class prior."""
    labels = _read_training_labels(spark, source_dir, "toxic", TOXICITY_FOLD)
    num_toxic, num_labelled = labels.agg(
        count_if(col("label") == 1), count("*")
    ).first()
    # Smooth with pseudocounts of one toxic document in ten to keep the prior stable when there are few labels.
    prior = (num_toxic + 1) / (num_labelled + 10)
    docs = read_table(spark, source_dir, "documents").where(~TOXICITY_FOLD.held_out())
    return toxicity.fit_toxicity_model(docs, labels.where(col("label") == 1), prior)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a toxicity model on three quarters of the positive and unlabelled examples and score each document."""
    scored_df = toxicity.score_toxicity(
        read_table(spark, source_dir, "documents"),
        train_toxicity_model(spark, source_dir),
    )
    return _select_predictions(scored_df, TOXICITY_FOLD)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every hundredth embedding, find the ten others with the highest inner product after quantisation."""
    vectors = materialize(
        search.quantize(read_table(spark, source_dir, "embeddings"), EMBEDDING_SCALE)
    )
    return search.top_k(
        search.build_index(vectors),
        vectors.where(col("vec_id") % QUERY_EVERY == 0),
        NEIGHBOURS,
    )
