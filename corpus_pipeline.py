"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``: the session, the previous stage's output, and the data
directory. All stages except the last preserve their input columns. Quality filtering runs first,
so low-quality documents neither train the language ID model nor displace a good copy during
deduplication.

``run`` does a trial run in scratch storage and returns the packing plan. When run as a script,
this module persists each stage to a store and writes sharded sequences of token ids::

    spark-submit corpus_pipeline.py DATA STORE --run-id 2026-07-13
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from spendwatch.llm.corpus import build_corpus
from spendwatch.llm.jaccard import drop_near_duplicates
from spendwatch.llm.language import identify_languages, train_language_model
from spendwatch.llm.quality import score_quality, train_quality_model
from spendwatch.llm.queries import SHARDS, packing_plan, read_documents, read_labels
from spendwatch.llm.secret_scan import redact_secrets
from spendwatch.session import get_session
from spendwatch.sources.scratch import stage
from spendwatch.sources.store import Store

# Bilingual text still meets this threshold; text that matches no language, or all, does not.
MIN_LANGUAGE_SCORE = 0.4


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or classifier, including null and empty texts."""
    model = train_quality_model(docs, read_labels(spark, sf_dir))
    return (
        score_quality(_wrap_in_struct(docs), model, text="row.text")
        .where("kept")
        .select("row.*")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no clear language. No-op if no row has a ``lang``."""
    model = train_language_model(docs)
    if not model.languages:
        return docs
    predictions = identify_languages(_wrap_in_struct(docs), model, text="row.text")
    return predictions.where(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest ``doc_id`` per group."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. Null texts stay null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. Null text is treated as an empty document."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description="Clean, pack and shard a corpus.")
    parser.add_argument("data", help="a folder with the tables documents and labels")
    parser.add_argument("store", help="the folder in which the results are published")
    parser.add_argument(
        "--shards", type=int, default=SHARDS, help="the number of training shards"
    )
    parser.add_argument(
        "--run-id", help="a retry with the same id skips the finished stages"
    )
    args = parser.parse_args(argv)
    store = Store(get_session(), args.store)
    # The last stage only produces a packing plan; build_corpus packs the actual token ids.
    build_corpus(args.data, STAGES[:-1], store, args.shards, args.run_id).show()


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest all columns in a struct so an operator's output columns can't overwrite them."""
    return docs.select(struct("*").alias("row"))


if __name__ == "__main__":
    main()
