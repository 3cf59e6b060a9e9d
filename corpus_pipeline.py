"""A five-stage pipeline that turns raw documents into training batches.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the
last preserve the input schema. Null text is treated as empty, a null id, language or source is
treated as a regular value, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playtrail.llm.exact_dedup import drop_exact_duplicates
from playtrail.llm.frames import wrap_rows, unwrap_rows
from playtrail.llm.jaccard_join import drop_near_duplicates
from playtrail.llm.mixing import mix_documents
from playtrail.llm.packing import plan_batches
from playtrail.llm.queries import train_toxicity_model
from playtrail.llm.recipe import STANDARD_MIX, source_domain
from playtrail.llm.tables import read_documents
from playtrail.llm.tokens import Vocabulary
from playtrail.llm.toxicity import drop_toxic
from playtrail.storage.scratch import materialize_and_release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled data in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents using the standard mix. A document sampled in two epochs appears twice."""
    input_cols = map(col, ("doc_id", "text", "lang", "source"))
    return unwrap_rows(
        mix_documents(wrap_rows(docs, *input_cols, source_domain()), STANDARD_MIX)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens of every row, including duplicate rows, into batches of similar length."""
    return plan_batches(docs, Vocabulary.load())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_release(stage(spark, docs, sf_dir), docs)
    return docs
