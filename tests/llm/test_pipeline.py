"""Tests for the corpus pipeline, using a synthetic corpus with one injected case per stage."""

from random import Random

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from spendwatch.sources.scratch import stage
from tests.llm.support import EDGE_CASE_TEXTS, SYLLABLES, make_docs_df, generate_text
from tests.support import collect_as_dict, collect_sorted_values

CLEAN, JUNK = range(60), range(60, 80)
DIGITS, COPY, NEAR_COPY, SECRET = range(80, 84)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = Random(0)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(80)]
    texts = [generate_text(rng, 100, lang) for lang in langs]
    texts[JUNK.start :] = [text.replace(" ", " ### ") for text in texts[JUNK.start :]]
    # The password is a dummy test value.
    secret_text = f"{generate_text(rng, 100)} password=made.up.for.the.test"
    injected = [
        " ".join(map(str, range(100))),
        texts[0],
        f"{texts[1]} more",
        secret_text,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = make_docs_df(spark, texts + injected, lang=langs + [None] * len(injected))
    conflicting_columns = {
        name: lit("theirs") for name in ("kept", "score", "row", "key", "length")
    }
    docs_df = docs_df.withColumns(
        {"n_chars": length("text").cast("bigint"), **conflicting_columns}
    )
    path = tmp_path_factory.mktemp("corpus")
    docs_df.union(docs_df.where("doc_id = 5")).write.parquet(
        f"{path}/documents.parquet"
    )
    is_good = ~col("doc_id").isin(*JUNK)
    labels_df = (
        spark.range(DIGITS + 1)
        .toDF("doc_id")
        .withColumn("quality", is_good.cast("int"))
    )
    labels_df.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_affects_only_its_target_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    ids_by_stage = {}
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, transform in filters:
        input_df = docs_df
        docs_df = stage(transform(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        ids_by_stage[name] = collect_sorted_values(docs_df, "doc_id")
    assert ids_by_stage == {
        "quality_rules": sorted([*CLEAN, 5, DIGITS, COPY, NEAR_COPY, SECRET]),
        "language_id": sorted([*CLEAN, 5, COPY, NEAR_COPY, SECRET]),
        "near_duplicates": [*CLEAN, SECRET],
        "secret_scan": [*CLEAN, SECRET],
    }
    assert collect_as_dict(docs_df, "doc_id", "text")[SECRET].endswith(
        " password=[REDACTED]"
    )
    assert docs_df.where(
        "n_chars != length(text) OR kept != 'theirs' OR score != 'theirs'"
    ).isEmpty()
    assert collect_sorted_values(pack(spark, docs_df, folder), "doc_id") == [
        *CLEAN,
        SECRET,
    ]


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["none", "odd"])
def test_each_stage_handles_edge_cases_in_isolation(spark, folder, texts):
    docs_df = make_docs_df(spark, texts, lang=[None] * len(texts))
    counts = [
        len(transform(spark, docs_df, folder).collect())
        for _, transform in corpus_pipeline.STAGES
    ]
    assert counts == ([0, 8, 7, 8, 8] if texts else [0] * 5)


def test_full_pipeline_retains_most_of_realistic_corpus(spark, small_dir):
    packed_ids = set(
        collect_sorted_values(corpus_pipeline.run(spark, small_dir), "doc_id")
    )
    assert (
        0.6
        < len(packed_ids) / spark.read.parquet(f"{small_dir}/documents.parquet").count()
        < 0.9
    )
