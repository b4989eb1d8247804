"""Build and persist a training corpus, committing each step so an interrupted run can resume.

The store gets one table per cleaning stage, named after the stage, plus these output tables:

``removed``    the ``doc_id`` of each removed document and the ``stage`` that removed it
``funnel``     the ``documents`` and ``bytes`` in the input and after each stage, by ``step``
``sequences``  the packed ``token_ids`` and piece ``offsets``, sorted by ``shard`` and ``slot``
``pieces``     the ``sequence_id`` and ``offset`` of every piece of every document
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length

from spendwatch.llm.packing import assemble_sequences, pack_pieces
from spendwatch.llm.queries import SHARDS, read_documents, training_pieces
from spendwatch.llm.sharding import assign_shards
from spendwatch.sources.scratch import scratch_scope, stage
from spendwatch.sources.store import Draft, Store

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

REMOVED = "removed"
FUNNEL = "funnel"
SEQUENCES = "sequences"
PIECES = "pieces"


def build_corpus(
    data_dir: str,
    stages: Sequence[Stage],
    store: Store,
    shards: int = SHARDS,
    run_id: str | None = None,
) -> DataFrame:
    """Clean, pack and shard the documents in ``data_dir``, and return the funnel table.

    A retry with the ``run_id`` of the store's last run skips the completed steps; any other run
    starts from scratch. The four output tables are committed atomically, so a training job sees
    the previous corpus until the new one is complete. A document counts as removed once no row has
    its ID. Rows with a null ID are only counted in the funnel. Empty input produces empty tables.
    """
    with store.draft() as draft:
        is_resuming = run_id is not None and draft.notes.get("run_id") == run_id
        finished = list(draft.notes.get("finished", [])) if is_resuming else []
        docs_by_stage = {"input": read_documents(store.spark, data_dir)}
        docs = docs_by_stage["input"]
        for name, transform in stages:
            if name not in finished:
                with scratch_scope():
                    draft.replace(name, transform(store.spark, docs, data_dir))
                finished.append(name)
                draft.commit(run_id=run_id, finished=finished)
            docs_by_stage[name] = docs = draft.read(name)
        if SEQUENCES not in finished:
            with scratch_scope():
                _write_sequences(docs, draft, shards)
            draft.replace(REMOVED, _get_removed_documents(docs_by_stage))
            draft.replace(FUNNEL, _build_funnel(docs_by_stage))
            draft.commit(run_id=run_id, finished=[*finished, SEQUENCES])
    return store.read(FUNNEL).orderBy("step")


def _write_sequences(docs: DataFrame, draft: Draft, shards: int) -> None:
    packed = pack_pieces(training_pieces(docs))
    draft.replace(PIECES, packed.drop("token_ids"))
    sharded = assign_shards(
        stage(assemble_sequences(packed)), shards, key="sequence_id"
    )
    draft.replace(SEQUENCES, sharded.orderBy("shard", "slot"))


def _get_removed_documents(docs_by_stage: dict[str, DataFrame]) -> DataFrame:
    ids = {
        name: docs.select("doc_id").dropna().distinct()
        for name, docs in docs_by_stage.items()
    }
    removed = (
        ids[prev_name].join(ids[name], "doc_id", "anti").withColumn("stage", lit(name))
        for prev_name, name in pairwise(ids)
    )
    return reduce(
        DataFrame.union, removed, ids["input"].limit(0).withColumn("stage", lit(""))
    )


def _build_funnel(docs_by_stage: dict[str, DataFrame]) -> DataFrame:
    totals = (
        docs.agg(
            lit(step).alias("step"),
            lit(name).alias("stage"),
            count("*").alias("documents"),
            coalesce(F.sum(octet_length("text")), lit(0)).alias("bytes"),
        )
        for step, (name, docs) in enumerate(docs_by_stage.items())
    )
    return reduce(DataFrame.union, totals)
