"""Incrementally load the star schema as transactions arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spendwatch import schema
from spendwatch.functions.money import Number
from spendwatch.functions.rules import UNUSUAL_LIMIT
from spendwatch.operators.cleaning import apply_amount_rules
from spendwatch.operators.narrowing import prune_to_batch_keys
from spendwatch.operators.star import (
    Star,
    customer_dimension,
    fact_table,
    new_merchants,
)
from spendwatch.schema import CUSTOMERS, FACTS, MERCHANTS, QUARANTINE
from spendwatch.sources.csv_format import is_sound, key_verdict
from spendwatch.sources.store import Draft, Store
from spendwatch.streaming.copies import deduplicate_stream
from spendwatch.streaming.runner import commit_batches, replay_feed


def start_star_load(
    feed: DataFrame,
    store: Store,
    every: str | None = None,
    limit: Number = UNUSUAL_LIMIT,
) -> StreamingQuery:
    """Append new facts, customers and merchant types, and quarantine rows with a missing ID.

    Facts are committed atomically with their dimension rows, and existing keys never change.
    """

    def load_batch(batch_df: DataFrame, draft: Draft) -> None:
        validated_df = batch_df.withColumn("verdict", key_verdict())
        cleaned_df = apply_amount_rules(validated_df.where(is_sound()), limit)
        customers_df = draft.read(CUSTOMERS, or_empty=schema.CUSTOMERS_SCHEMA)
        customers_df = prune_to_batch_keys(customers_df, batch_df, ["id_cliente"])
        merchants_df = draft.read(MERCHANTS, or_empty=schema.MERCHANTS_SCHEMA)
        draft.append(MERCHANTS, new_merchants(cleaned_df, merchants_df))
        new_rows_by_table = {
            CUSTOMERS: customer_dimension(cleaned_df).join(
                customers_df, "id_cliente", "anti"
            ),
            FACTS: fact_table(cleaned_df, draft.read(MERCHANTS)),
            QUARANTINE: validated_df.where(~is_sound()).withColumnRenamed(
                "verdict", "reason"
            ),
        }
        draft.together(draft.append, new_rows_by_table)

    deduplicated_df = deduplicate_stream(feed, "secuencia", *schema.RECORD_FIELDS)
    return commit_batches(deduplicated_df, store, load_batch, every)


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed into a star schema, and return the final facts with their merchant types."""
    store = replay_feed(spark, data_dir, start_star_load)
    return Star.read(store.snapshot().read).facts_with_types()
