"""Corpus pipeline: filter documents by toxicity and language, deduplicate them, and pack them into training sequences.

Each stage takes the session, the previous stage's output, and the input directory. All stages process full texts
of any length, treat null text as empty, and return empty output for empty input. Filters pass retained rows through
unchanged, including any extra columns. Duplicate rows are kept or dropped together until the deduplication stage.
"""

from pyspark.sql import DataFrame, SparkSession

from reelrank.llm import jobs
from reelrank.llm.language import filter_identified_languages
from reelrank.llm.packing import pack_chunks
from reelrank.llm.simhash import drop_near_duplicates
from reelrank.llm.toxicity import drop_toxic
from reelrank.sources.scratch import materialize


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic. Null and empty texts are kept, and nothing is dropped if there are no labels."""
    model = jobs.train_toxicity_model(
        docs, jobs.read_corpus_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model, jobs.TOXICITY_THRESHOLD)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or an ambiguous language. A null ``lang`` alone does not drop a document."""
    return filter_identified_languages(docs, jobs.train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest id (nulls last) in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, assigned sequence and position in that sequence."""
    return pack_chunks(jobs.tokenize_and_chunk_documents(docs), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", filter_toxicity),
    ("language_id", filter_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result. Empty input gives empty output."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
