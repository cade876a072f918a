"""Predefined queries over a directory of ``documents``, ``labels`` and ``embeddings`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.llm import (
    embedding_dedup,
    packing,
    piece_encoding,
    privacy,
    simhash_dedup,
)
from returnscope.llm.batches import TOKEN_TYPE
from returnscope.llm.corpus import ID, TEXT, in_fold, text_or_empty
from returnscope.llm.fingerprints import as_hex
from returnscope.llm.language import LanguageIdentifier
from returnscope.llm.language_model import CountedCorpus
from returnscope.llm.quality import QualityModel
from returnscope.llm.toxicity import ToxicityModel
from returnscope.llm.vocabulary import PieceVocabulary, resolve_tokenizer_path
from returnscope.queries import tables

DOCUMENTS = "documents"
LABELS = "labels"
EMBEDDINGS = "embeddings"

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7

# (held-out fold, number of folds) for each model type.
_LANGUAGE_FOLD = (0, 5)
_LANGUAGE_MODEL_FOLD = (1, 5)
_CLASSIFIER_FOLD = (2, 4)


def fit_language_identifier(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> LanguageIdentifier:
    """Train a language identifier, excluding the held-out documents."""
    vocabulary = PieceVocabulary.load(
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return LanguageIdentifier.fit(
        documents.where(~in_fold(*_LANGUAGE_FOLD)), vocabulary
    )


def fit_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity classifier, excluding the held-out labels."""
    return ToxicityModel.fit(documents, labels.where(~in_fold(*_CLASSIFIER_FOLD)))


def language_predictions(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's predicted language and its posterior, using a 20% holdout."""
    documents = tables.read(spark, data_dir, DOCUMENTS)
    prediction = fit_language_identifier(documents, tokenizer_dir).predict(F.col(TEXT))
    held_out = in_fold(*_LANGUAGE_FOLD).alias("held_out")
    return documents.select(ID, held_out, prediction.alias("found")).select(
        ID, "held_out", "found.*"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect emails, IP addresses, card and phone numbers, and the terms that reveal them.

    Spans are formatted as ``kind:start:end``. ``base_sha256`` hashes only the regex-matched
    entity spans.
    """
    documents = tables.read(spark, data_dir, DOCUMENTS).select(ID, TEXT)

    def count_spans(kind: privacy.EntityKind) -> Column:
        kind_spans = F.filter("spans", lambda span: span["kind"] == kind.name)
        return F.size(kind_spans).cast("long").alias(f"n_{kind.name}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.concat_ws(",", formatted)

    entity_spans = F.filter(
        "spans", lambda span: span["kind"] != privacy.REVEALING_TERM
    )
    return privacy.with_private_spans(documents).select(
        ID,
        *map(count_spans, privacy.STANDARD_KINDS),
        F.sha2(format_spans(entity_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each text as 32-bit little-endian SentencePiece IDs and flag if it round-trips."""
    vocabulary = PieceVocabulary.load(
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    documents = tables.read(spark, data_dir, DOCUMENTS)
    documents = documents.select(
        ID, TEXT, F.xxhash64(text_or_empty()).alias("checksum")
    )
    decoded = piece_encoding.decode(F.col("token_ids"), vocabulary)
    return piece_encoding.encode(documents, vocabulary).select(
        ID,
        (F.length("token_ids") / TOKEN_TYPE.itemsize).cast("long").alias("n_tokens"),
        "token_ids",
        (F.xxhash64(decoded) == F.col("checksum")).alias("round_trip"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches (cosine similarity >= 0.95), cluster and keep flag."""
    return embedding_dedup.group_near_duplicates(
        tables.read(spark, data_dir, EMBEDDINGS)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, using a 25% label holdout."""
    documents = tables.read(spark, data_dir, DOCUMENTS)
    model = fit_toxicity_model(documents, tables.read(spark, data_dir, LABELS))
    return _classify_documents(documents, model.score(F.col(TEXT)), TOXICITY_THRESHOLD)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's interpolated-trigram log10 probability, using a 20% holdout."""
    documents = tables.read(spark, data_dir, DOCUMENTS)
    corpus = CountedCorpus.of(documents, ~in_fold(*_LANGUAGE_MODEL_FOLD))
    return corpus.score(corpus.learn_weights()).select(
        ID,
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(corpus.training_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, using a 25% label holdout."""
    documents = tables.read(spark, data_dir, DOCUMENTS)
    labels = tables.read(spark, data_dir, LABELS).where(~in_fold(*_CLASSIFIER_FOLD))
    model = QualityModel.fit(documents, labels)
    return _classify_documents(documents, model.score(F.col(TEXT)), QUALITY_THRESHOLD)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's SimHash over 3-word shingles and its cluster (Hamming distance <= 3)."""
    clusters = simhash_dedup.group_near_duplicates(
        tables.read(spark, data_dir, DOCUMENTS)
    )
    return clusters.withColumn("fingerprint", as_hex(F.col("fingerprint")))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's checksum and position in the packed 4,096-token sequences."""
    documents = tables.read(spark, data_dir, DOCUMENTS)
    return pack_documents(documents, tokenizer_dir, with_tokens=False)


def pack_documents(
    documents: DataFrame, tokenizer_dir: str | None = None, with_tokens: bool = True
) -> DataFrame:
    """Pack the given documents as in ``packed_pieces``, including ``token_ids`` by default."""
    chunks = packing.tokenize_and_chunk(
        documents, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    metadata_cols = [ID, "piece", "start", "length", "ids_crc32"]
    token_cols = ["token_ids"] if with_tokens else []
    chunks = chunks.withColumn("ids_crc32", F.crc32("token_ids")).select(
        *metadata_cols, *token_cols
    )
    return packing.pack_sequences(chunks).select(
        *metadata_cols, "sequence_id", "offset", *token_cols
    )


def _classify_documents(
    documents: DataFrame, score: Column, threshold: float
) -> DataFrame:
    held_out = in_fold(*_CLASSIFIER_FOLD).alias("held_out")
    scored = documents.select(ID, held_out, score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
