"""Jobs that apply the corpus operators to the tables in an input directory.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``embeddings`` (vec_id,
embedding) and ``conversations`` (conv_id, turn, role, text). Tokenizer files are loaded from ``tokenizer_dir``,
which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.byte_bpe import decode_to_bytes, encode_texts, load_rank_file
from reelrank.llm.chat_template import ChatTemplate
from reelrank.llm.curve_search import search_curves
from reelrank.llm.derivatives import build_derivatives
from reelrank.llm.embedding_dedup import find_near_duplicate_vectors
from reelrank.llm.language import LanguageModel, fit_language_model
from reelrank.llm.packing import split_into_chunks, pack_chunks
from reelrank.llm.reply_trees import format_turns
from reelrank.llm.simhash import find_near_duplicate_groups
from reelrank.llm.token_files import read_token_files, write_token_files
from reelrank.llm.tokenizing import token_ids
from reelrank.llm.toxicity import (
    ToxicityModel,
    fit_toxicity_model,
    join_toxicity_labels,
)
from reelrank.llm.warc import field, read_warc, write_warc
from reelrank.sources.scratch import unique_scratch_path
from reelrank.sources.tables import Folders, table_path

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
STREAM_END_ID = 2
PACKING_END_ID = 0
SEQUENCE_TOKENS = 2048
TOXICITY_THRESHOLD = 0.3

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 * 2**20


def read_corpus_table(
    spark: SparkSession, input_dir: Folders, table_name: str
) -> DataFrame:
    """Read an input table with all of its columns.

    Text rows are large, so this also sets a small Arrow batch size on the session unless one is already configured.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return spark.read.parquet(table_path(spark, input_dir, table_name))


def derive_warc_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write metadata and text records for all WARC files in a directory, and return the written records."""
    return derive_archive(read_warc(spark, input_dir), output_dir)


def derive_archive(
    records: DataFrame,
    output_dir: str | None = None,
    passthrough_fields: Sequence[str] = (),
) -> DataFrame:
    """Write a web archive's metadata and text records as WARC files, then read them back and verify their digests."""
    spark = records.sparkSession
    output_path = output_dir or unique_scratch_path(spark, "derivatives")
    write_warc(build_derivatives(records, passthrough_fields), output_path)
    header_columns = {
        "warc_type": "WARC-Type",
        "record_id": "WARC-Record-ID",
        "refers_to": "WARC-Refers-To",
        "concurrent_to": "WARC-Concurrent-To",
        "target_uri": "WARC-Target-URI",
        "source_payload_digest": "WARC-Refers-To-Payload-Digest",
        "block_digest": "WARC-Block-Digest",
    } | {name.lower().replace("-", "_"): name for name in passthrough_fields}
    written_records = read_warc(spark, output_path).select(
        *(field(name).alias(column) for column, name in header_columns.items()), "block"
    )
    digest_matches = F.col("block_digest") == F.concat(
        F.lit("sha256:"), F.sha2("block", 256)
    )
    return written_records.select(
        *header_columns,
        digest_matches.alias("digest_matches"),
        F.col("block").cast("string").alias("content"),
    )


def dedup_embeddings(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Group embeddings linked by a cosine similarity of at least 0.9, and flag the canonical row of each group."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, input_dir, "embeddings")
    )


def byte_bpe_round_trip(
    spark: SparkSession, input_dir: Folders, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, returning digests of the token ids and decoded bytes."""
    bpe = load_rank_file(_tokenizer_path(tokenizer_dir, BYTE_RANKS_FILE))
    return encode_texts(read_corpus_table(spark, input_dir, "documents"), bpe).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(decode_to_bytes("ids", bpe), 256).alias("decoded_sha256"),
    )


def nearest_embeddings(
    spark: SparkSession, input_dir: Folders, query_every: int = 20, k: int = 20
) -> DataFrame:
    """Find the nearest neighbours by inner product for embeddings whose id is a multiple of ``query_every``."""
    embeddings = read_corpus_table(spark, input_dir, "embeddings")
    result = search_curves(
        embeddings, embeddings.filter(F.col("vec_id") % query_every == 0), k
    )
    metrics = {
        "window": F.lit(result.window).cast("bigint"),
        "sample_recall": F.lit(result.sample_recall),
    }
    return result.neighbours.withColumns(metrics)


def format_chats(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Format every conversation as training text with a loss mask."""
    return format_turns(read_corpus_table(spark, input_dir, "conversations"))


def audit_chat_format(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, parse the output back, and hash the turns and the text selected by the loss mask."""
    parsed = format_turns(turns, template).select(
        "conv_id",
        template.parse("text").alias("turns"),
        F.array_join(template.masked_texts("text", "loss_mask"), "").alias("trained"),
        F.length("text").cast("bigint").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def export_token_stream(
    spark: SparkSession,
    input_dir: Folders,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the token ids of all documents to compressed token files, then read them back to list each document."""
    output_path = output_dir or unique_scratch_path(spark, "tokens")
    documents = read_corpus_table(spark, input_dir, "documents")
    write_token_files(
        _tokenize_documents(documents, STREAM_END_ID, tokenizer_dir), output_path
    )
    return read_token_files(spark, output_path).drop("ids")


def plan_sequences(
    spark: SparkSession, input_dir: Folders, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document chunk to a training sequence and an offset within it."""
    chunks = tokenize_and_chunk_documents(
        read_corpus_table(spark, input_dir, "documents"), tokenizer_dir
    )
    return pack_chunks(chunks.drop("ids"), SEQUENCE_TOKENS)


def group_near_duplicates(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, input_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def score_toxicity(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Score every document for toxicity. A quarter of the documents are held out from training for evaluation."""
    documents = read_corpus_table(spark, input_dir, "documents")
    model = train_toxicity_model(
        documents, read_corpus_table(spark, input_dir, "labels")
    )
    return model.score(documents).select(
        "doc_id",
        _is_held_out(4, 2).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_windows",
        "n_toxic_windows",
    )


def identify_languages(spark: SparkSession, input_dir: Folders) -> DataFrame:
    """Predict every document's language. A third of the documents are held out from training for evaluation."""
    documents = read_corpus_table(spark, input_dir, "documents")
    predictions = train_language_model(documents).identify(documents)
    return predictions.select(
        "doc_id",
        _is_held_out(3, 1).alias("held_out"),
        "lang_pred",
        "score",
        "ambiguous",
    )


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout set."""
    return fit_toxicity_model(
        join_toxicity_labels(documents, labels.filter(~_is_held_out(4, 2)))
    )


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train the language identification model on the documents, excluding the holdout set."""
    return fit_language_model(documents.filter(~_is_held_out(3, 1)))


def tokenize_and_chunk_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize the documents and split them into chunks that fit a training sequence."""
    return split_into_chunks(
        _tokenize_documents(documents, PACKING_END_ID, tokenizer_dir), SEQUENCE_TOKENS
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def _tokenize_documents(
    documents: DataFrame, eos_id: int, tokenizer_dir: str | None
) -> DataFrame:
    ids = token_ids("text", _tokenizer_path(tokenizer_dir, WORD_TOKENIZER_FILE), eos_id)
    return documents.select("doc_id", ids.alias("ids"))


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise FileNotFoundError(
            f"give tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(directory, filename)
