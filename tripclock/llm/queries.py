"""Queries that run each corpus operator with production parameters on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.llm import (
    jaccard,
    language_id,
    language_model,
    licenses,
    neighbours,
    packing,
    quality,
    sentence_pieces,
    token_counts,
)
from tripclock.llm.tokenizing import tokenizer_path
from tripclock.sources.inputs import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_holdout(3)
    )
    classifier = language_id.fit_language_classifier(
        documents.filter(~F.col("held_out"))
    )
    predictions = language_id.identify_languages(documents, classifier)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours among all embeddings for each id divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings.filter(F.col("vec_id") % 50 == 0), embeddings, 5
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components linked by word 5-gram Jaccard similarity >= 0.8."""
    return jaccard.jaccard_components(read_table(spark, data_dir, "documents"))


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count documents by token length, along with the tokens retained at each context limit."""
    documents = read_table(spark, data_dir, "documents")
    return token_counts.length_histogram(
        documents, tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and score it against those labelled high quality."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality_from_labels(
        documents, read_table(spark, data_dir, "labels")
    ).drop("text")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence sentences in every document and resolve them to licences."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return licenses.scan_licenses(documents).drop("text")


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences, splitting only those that are longer."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def sentence_piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    round_tripped = sentence_pieces.round_trip(
        documents, tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return round_tripped.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on four fifths of them."""
    documents = read_table(spark, data_dir, "documents")
    model = language_model.train_language_model(documents.filter(~_is_holdout(5)))
    scores = language_model.score_documents(documents, model)
    return scores.select(
        "doc_id", _is_holdout(5).alias("held_out"), *scores.columns[1:]
    )


def score_quality_from_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score document quality, using the documents labelled high quality as the trusted corpus."""
    model = quality.fit_quality_model(
        documents, quality.select_trusted_documents(documents, labels)
    )
    return quality.score_quality(documents, model)


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each document piece, with a checksum instead of its token ids."""
    tokenizer_file = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    pieces = packing.split_into_pieces(
        documents, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_best_fit(pieces, SEQUENCE_TOKENS)


def _is_holdout(n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(1)
