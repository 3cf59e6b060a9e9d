"""Queries that run each corpus operator on a full table in a data folder with standard settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, crc32

from playtrail.llm.exact_dedup import find_exact_duplicates
from playtrail.llm.html_text import extract_text
from playtrail.llm.jaccard_join import cluster_near_duplicates
from playtrail.llm.language import fit_language_model, identify_language
from playtrail.llm.mixing import mix_documents, estimate_token_count
from playtrail.llm.packing import plan_batches
from playtrail.llm.recipe import STANDARD_MIX, source_domain
from playtrail.llm.search import quantize, find_top_k_matches
from playtrail.llm.tables import (
    read_documents,
    read_embeddings,
    read_labels,
    read_pages,
)
from playtrail.llm.token_store import write_token_store
from playtrail.llm.tokens import Vocabulary
from playtrail.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from playtrail.storage import folders
from playtrail.storage.scratch import create_scratch_folder

EMBEDDING_SCALE = 1024
QUERY_ID_STEP = 100


def stored_token_digests(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to a token store and return each one's stored position and checksum."""
    path = folders.join_path(
        output_dir or create_scratch_folder(spark, "tokens"), "token_store"
    )
    store = write_token_store(read_documents(spark, data_dir), path, Vocabulary.load())
    checksum = crc32("token_ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    n_chars = char_length("text").cast("long").alias("n_chars")
    return extract_text(read_pages(spark, data_dir)).select(
        "page_id", "url", "text", n_chars
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its exact-duplicate group, where the largest id is canonical."""
    return find_exact_duplicates(read_documents(spark, data_dir), keep="largest")


def length_bucketed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a batch and slot to every sequence of every document."""
    return plan_batches(read_documents(spark, data_dir), Vocabulary.load())


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard mix, with one row per document for each epoch in which it is sampled."""
    docs = read_documents(spark, data_dir).withColumn("domain", source_domain())
    return mix_documents(docs, STANDARD_MIX).select(
        "doc_id",
        "domain",
        "lang",
        "source",
        "epoch",
        "draw",
        estimate_token_count().alias("n_tokens"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it at both 0.5 and its language's threshold."""
    scored = score_toxicity(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out(0, 5), "score", predicted, "threshold", "rejected"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose five-word shingles have Jaccard similarity >= 0.8."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = _is_held_out(2, 4)
    predictions = identify_language(docs, fit_language_model(docs.where(~is_held_out)))
    return predictions.select("doc_id", is_held_out, "lang_pred", "score", "rejected")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth id, find the ten other vectors with the highest integer inner product."""
    vectors = quantize(read_embeddings(spark, data_dir), EMBEDDING_SCALE)
    return find_top_k_matches(
        vectors.where(col("vec_id") % QUERY_ID_STEP == 0), vectors
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on a data folder's labels, holding out a fifth for evaluation."""
    labels = read_labels(spark, data_dir).where(~_is_held_out(0, 5))
    return fit_toxicity_model(read_documents(spark, data_dir), labels)


def _is_held_out(fold: int, num_folds: int) -> Column:
    """Check whether the checksum of a row's id assigns it to ``fold``. Null ids are in no fold."""
    checksum = crc32(col("doc_id").cast("string"))
    return (checksum % num_folds).eqNullSafe(fold).alias("held_out")
