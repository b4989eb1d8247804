"""Queries that run each operator with its production settings on a full table in a data directory.

Text and token id outputs are replaced by digests, so that two runs can be compared without storing
the full outputs.
"""

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    lead,
    length,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spendwatch.llm.bpe import decode_tokens, encode_texts
from spendwatch.llm.chat import format_chats, extract_trained_text, parse_turns
from spendwatch.llm.embeddings import link_embeddings
from spendwatch.llm.expressions import text_or_empty
from spendwatch.llm.jaccard import jaccard_join
from spendwatch.llm.language import identify_languages, train_language_model
from spendwatch.llm.packing import split_into_pieces, pack_pieces
from spendwatch.llm.quality import score_quality, train_quality_model
from spendwatch.llm.secret_scan import BASE_RULES, find_secrets
from spendwatch.llm.sharding import assign_shards
from spendwatch.llm.token_counts import count_tokens
from spendwatch.llm.vocabulary import Vocabulary
from spendwatch.sources.tables import read_table

TRAINING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
SHARDS = 40

_CHAT_DIGESTS = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return read_table(spark, data_dir, "documents")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for a subset of documents: ``doc_id`` and ``quality`` (1 = good, 0 = bad)."""
    return read_table(spark, data_dir, "labels")


def chat_digests(turns: DataFrame, **options) -> DataFrame:
    """Format conversations, parse the result, and hash its turns and trained text.

    Each turn is hashed as its role, a line feed, its text and another line feed.
    """
    formatted = col("formatted")
    parsed = struct(
        parse_turns(formatted).alias("turns"),
        extract_trained_text(formatted, col("loss_spans")).alias("trained"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parts = (
        format_chats(turns, **options)
        .select("*", inline(array(parsed)))
        .select(
            "conv_id",
            "part",
            size("turns").alias("n_turns"),
            array_join(lines, "").alias("lines"),
            "trained",
            length(formatted).alias("formatted_chars"),
        )
    )
    is_last = lead("part").over(Window.partitionBy("conv_id").orderBy("part")).isNull()
    sorted_parts = parts.withColumn("is_last", is_last).sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_parts.mapInArrow(_digest_parts, from_arrow_schema(_CHAT_DIGESTS))


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each conversation's parts sequentially, since partial digests can't be merged."""
    turns_hash = sha256()
    loss_hash = sha256()
    n_turns = 0
    loss_chars = 0
    n_chars = 0
    for batch in batches:
        rows = []
        for part in batch.to_pylist():
            turns_hash.update(part["lines"].encode())
            loss_hash.update(part["trained"].encode())
            n_turns += part["n_turns"]
            loss_chars += len(part["trained"])
            n_chars += part["formatted_chars"]
            if part["is_last"]:
                row = (
                    n_turns,
                    turns_hash.hexdigest(),
                    loss_chars,
                    loss_hash.hexdigest(),
                    n_chars,
                )
                rows.append(dict(zip(_CHAT_DIGESTS.names, (part["conv_id"], *row))))
                turns_hash = sha256()
                loss_hash = sha256()
                n_turns = 0
                loss_chars = 0
                n_chars = 0
        yield pa.RecordBatch.from_pylist(rows, _CHAT_DIGESTS)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard >= 0.75 on five-word shingles."""
    return jaccard_join(read_documents(spark, data_dir))


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents, append the end token, and split into pieces that fit a sequence."""
    return split_into_pieces(
        encode_texts(docs, Vocabulary.load(TRAINING_VOCABULARY)), END_OF_DOCUMENT
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum of its token ids."""
    pieces = training_pieces(docs)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return packing_plan(read_documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts, predicted quality and whether it passes the filter."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    model = train_quality_model(docs, read_labels(spark, data_dir))
    return score_quality(docs, model).drop("text")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, and count and hash base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and hash both results."""
    vocabulary = Vocabulary.load(TRAINING_VOCABULARY)
    encoded = encode_texts(read_documents(spark, data_dir), vocabulary)
    return decode_tokens(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at cosine similarity >= 0.95."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Its size is its text bytes plus 16 bytes of overhead.

    Shards are balanced by row count (``law`` is ``rows``). With this strategy a document's shard
    also depends on the other documents, so ``grown_shard``, its assignment after adding one more
    shard, is null.
    """
    text = text_or_empty("text")
    doc_sizes = read_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(text).cast("bigint") + 16).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(doc_sizes, SHARDS).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over 1024 tokens."""
    counts = count_tokens(
        read_documents(spark, data_dir), Vocabulary.load(COUNTING_VOCABULARY)
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
