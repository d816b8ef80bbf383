"""Jobs that run each operator, with its production settings, on the tables of a source folder.

The folder contains the Parquet tables ``documents``, ``labels`` and ``embeddings``. The classifiers exclude one fold
of the documents from training and mark it as ``held_out``, so that they can be evaluated on unseen data.
"""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from tabwright.llm.embedding_dedup import find_similar_vectors
from tabwright.llm.exact_dedup import find_exact_duplicates
from tabwright.llm.language_id import fit_languages, identify_languages
from tabwright.llm.near_dedup import find_near_duplicates
from tabwright.llm.packing import (
    build_sequences,
    pack_sequences,
    compute_training_costs,
)
from tabwright.llm.quality import QualityModel, fit_quality, score_quality
from tabwright.llm.ragged import Ragged, lengths_to_offsets
from tabwright.llm.sentence_pieces import (
    PieceCodec,
    Pieces,
    load_piece_model,
    summarize_pieces,
)
from tabwright.llm.sharding import assign_shards, write_shards
from tabwright.llm.tasks import Columns
from tabwright.llm.token_files import TokenStore
from tabwright.llm.tokenization import TextEncoder, count_tokens, tokenize
from tabwright.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tabwright.llm.training import in_fold
from tabwright.sources.files import join_path
from tabwright.sources.scratch import new_scratch_folder

# (number of folds, index of the held-out fold)
TOXICITY_HOLDOUT_FOLD = (5, 0)
LANGUAGE_HOLDOUT_FOLD = (4, 2)
QUALITY_HOLDOUT_FOLD = (4, 2)

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
EOS_ID = 1
# No token has this id, so a trainer can mask the padding.
PAD_ID = -1
SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity and return its most toxic clause."""
    scores = score_toxicity(
        read_table(spark, source, "documents"), train_toxicity_model(spark, source)
    )
    return scores.select(
        *_prediction_columns(TOXICITY_HOLDOUT_FOLD, TOXICITY_THRESHOLD),
        "toxic_clauses",
        "worst_clause",
    )


def balanced_shards(
    spark: SparkSession, source: str, output: str | None = None, *, n_shards: int = 16
) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, with identical texts in the same shard.

    ``law`` is the balancing metric. ``grown_shard`` is null because changing the shard count moves every shard
    boundary. If ``output`` is set, the shards are written to its ``shards`` subfolder.
    """
    documents = read_table(spark, source, "documents")
    assignment = assign_shards(documents, n_shards)
    if output:
        write_shards(documents, assignment, join_path(output, "shards"))
    columns = (
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
    return assignment.selectExpr(*columns)


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Train on the ``lang`` column, then predict each document's primary language and list all detected languages."""
    documents = read_table(spark, source, "documents")
    held_out = in_fold(*LANGUAGE_HOLDOUT_FOLD)
    predictions = identify_languages(
        documents, fit_languages(documents.filter(~held_out))
    )
    languages = array_join("mixture.lang", ",").alias("languages")
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("lang").alias("lang_pred"),
        "score",
        languages,
    )


def exact_duplicates(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Group documents that are identical apart from whitespace, and mark the one to keep in each group.

    If ``output`` is set, the hash index is persisted to its ``hash_index`` subfolder.
    """
    index_folder = output and join_path(output, "hash_index")
    result = find_exact_duplicates(
        read_table(spark, source, "documents"), index_folder=index_folder
    )
    return result.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def embedding_duplicates(
    spark: SparkSession, source: str, *, threshold: float = 0.9
) -> DataFrame:
    """Match embeddings with cosine similarity of at least ``threshold``, and mark one per component as kept."""
    return find_similar_vectors(read_table(spark, source, "embeddings"), threshold)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for quality and identify its highest-weighted passage."""
    scores = score_quality(
        read_table(spark, source, "documents"), train_quality_model(spark, source)
    )
    return scores.select(
        *_prediction_columns(QUALITY_HOLDOUT_FOLD, QUALITY_THRESHOLD),
        "n_passages",
        "key_passage",
    )


def packed_token_files(
    spark: SparkSession, source: str, output: str | None = None, *, tokenizers: str = ""
) -> DataFrame:
    """Write documents as bit-packed token ids, read the files back, and return each document's location and checksum.

    If ``output`` is set, the files are persisted to its ``token_files`` subfolder.
    """
    store = TokenStore(
        spark,
        (
            join_path(output, "token_files")
            if output
            else new_scratch_folder(spark, "tokens").path
        ),
    )
    store.write(
        read_table(spark, source, "documents"), load_word_encoder(spark, tokenizers)
    )
    return store.summarize(_compute_checksums, "ids_crc32 bigint")


def near_duplicates(
    spark: SparkSession, source: str, *, threshold: float = 0.85
) -> DataFrame:
    """Match documents whose five-word shingle similarity reaches ``threshold``, and mark one per component as kept."""
    result = find_near_duplicates(read_table(spark, source, "documents"), threshold)
    return result.select(
        "doc_id", "n_shingles", "component_id", "kept", "component_size"
    )


def packed_sequences(
    spark: SparkSession, source: str, output: str | None = None, *, tokenizers: str = ""
) -> DataFrame:
    """Pack the tokens of all documents into training sequences of 512 to 8,192 tokens.

    If ``output`` is set, the sequences are padded with -1 and written to its ``sequences`` subfolder.
    """
    return pack_documents(
        read_table(spark, source, "documents"),
        tokenizers,
        output and join_path(output, "sequences"),
    )


def piece_round_trip(
    spark: SparkSession, source: str, *, tokenizers: str = ""
) -> DataFrame:
    """Round-trip documents through SentencePiece, returning digests of the ids and decoded text, and bytes covered."""
    model = load_piece_model(
        spark, _resolve_tokenizer_path(tokenizers, SENTENCEPIECE_MODEL_FILE)
    )
    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string, covered_bytes bigint"
    return summarize_pieces(
        read_table(spark, source, "documents"), model, _round_trip_digests, schema
    )


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a Parquet table from the source folder."""
    return spark.read.parquet(join_path(source, f"{table}.parquet"))


def train_toxicity_model(spark: SparkSession, source: str) -> ToxicityModel:
    """Train the toxicity model on the source's labels, excluding the held-out fold."""
    labels = read_table(spark, source, "labels").filter(
        ~in_fold(*TOXICITY_HOLDOUT_FOLD)
    )
    return fit_toxicity(read_table(spark, source, "documents"), labels)


def train_quality_model(spark: SparkSession, source: str) -> QualityModel:
    """Train the quality model on the source's labels, excluding the held-out fold."""
    labels = read_table(spark, source, "labels").filter(~in_fold(*QUALITY_HOLDOUT_FOLD))
    return fit_quality(read_table(spark, source, "documents"), labels)


def load_word_encoder(spark: SparkSession, tokenizers: str = "") -> TextEncoder:
    """Load the word tokenizer from the given folder, falling back to the ``TOKENIZER_DIR`` environment variable."""
    return TextEncoder.load(
        spark,
        _resolve_tokenizer_path(tokenizers, WORD_TOKENIZER_FILE),
        EOS_ID,
        word_by_word=True,
    )


def pack_documents(
    documents: DataFrame, tokenizers: str = "", output_folder: str | None = None
) -> DataFrame:
    """Pack the word tokenizer's ids into the production sequence lengths. Given a new folder, write the sequences."""
    encoder = load_word_encoder(documents.sparkSession, tokenizers)
    placements = pack_sequences(
        count_tokens(documents, encoder), compute_training_costs(SEQUENCE_LENGTHS)
    )
    if output_folder:
        build_sequences(placements, tokenize(documents, encoder), PAD_ID).write.parquet(
            output_folder
        )
    return placements.drop("text_hash")


def _resolve_tokenizer_path(folder: str, filename: str) -> str:
    return join_path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], filename)


def _prediction_columns(
    holdout_fold: tuple[int, int], threshold: float
) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return [
        col("doc_id"),
        in_fold(*holdout_fold).alias("held_out"),
        col("score"),
        predicted,
    ]


def _compute_checksums(ids: Ragged) -> Columns:
    return [[zlib.crc32(row) for row in ids]]


def _round_trip_digests(pieces: Pieces, codec: PieceCodec) -> Columns:
    ids = pieces.ids
    id_strings = pa.array(np.arange(ids.values.max(initial=0) + 1)).cast(pa.string())
    csv_ids = Ragged.of_bytes(
        pc.binary_join_element_wise(id_strings, "", ",").take(ids.values)
    )
    return (
        ids.lengths,
        [
            hashlib.sha256(row[:-1]).hexdigest()
            for row in Ragged(csv_ids.values, csv_ids.offsets[ids.offsets])
        ],
        [hashlib.sha256(text.encode()).hexdigest() for text in codec.decode(ids)],
        np.diff(
            lengths_to_offsets(pieces.ends.values - pieces.begins.values)[ids.offsets]
        ),
    )
