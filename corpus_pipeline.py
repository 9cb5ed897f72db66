"""From raw documents to training tokens.

Toxic documents go, one document of each group of near duplicates stays, documents that
hold benchmark text go, the sources are mixed to their target weights, and the mix is
written as token records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelwatch.llm.decontaminate import find_benchmark_text, is_contaminated
from levelwatch.llm.mixture import mix
from levelwatch.llm.near_duplicates import drop_near_duplicates
from levelwatch.llm.texts import free_name
from levelwatch.llm.token_records import default_tokenizer, write_token_records
from levelwatch.llm.toxicity import REJECT_AT, learn_from, with_toxicity
from levelwatch.session import run_dir
from levelwatch.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the toxicity score of rejection, by a lexicon learned from the labels in the folder."""
    name = free_name(docs, "_toxicity")
    scored = with_toxicity(docs, learn_from(docs, read_table(spark, folder, "labels")), name)
    return scored.where(F.col(name)["score"] < REJECT_AT).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its runs of five words."""
    return drop_near_duplicates(docs, length=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth is text of the benchmark in the folder."""
    name = free_name(docs, "_hits")
    found = find_benchmark_text(docs, read_table(spark, folder, "benchmark"), name)
    return found.where(~is_contaminated(name)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The offset index of the token records written from the documents."""
    return write_token_records(docs, run_dir(spark, "training_tokens"), default_tokenizer(), by_word=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("mixture", mix_sources),
    ("token_records", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is stored for the next."""
    docs, out = read_table(spark, folder, "documents"), run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
