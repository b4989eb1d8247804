"""Count tokens by batch encoding in Arrow UDFs that return only lengths."""

import os
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spendwatch.llm import ragged
from spendwatch.llm.batches import (
    MAX_BATCH_BYTES,
    BatchFunction,
    annotate,
    split_by_bytes,
    struct_array,
)
from spendwatch.llm.fragments import (
    CACHE_LOOKUP_BYTES,
    FragmentCache,
    split_into_fragments,
)
from spendwatch.llm.piece_vocabulary import PieceVocabulary, split_into_chunks
from spendwatch.llm.vocabulary import Vocabulary


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary | PieceVocabulary,
    limit: int = 1024,
    text: str = "text",
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (whether ``n_tokens`` exceeds ``limit``).

    Counts match the vocabulary's library when no special tokens are added. A special token's string
    inside a text is treated as that token by ``tokenizers`` and as plain text by ``sentencepiece``.
    Texts are split at safe boundaries if the tokenizer is known to have them, and encoded in
    batches of equal byte size. Requires no shuffle.

    Null and empty texts have counts of zero. All rows, including duplicates, and other columns are
    preserved; existing columns with the same names as the outputs are replaced.
    """
    # Broadcast the vocabulary so it is loaded once per worker instead of once per task.
    broadcast = docs.sparkSession.sparkContext.broadcast
    if isinstance(vocabulary, PieceVocabulary):
        make_counter = partial(
            _make_sentencepiece_counter,
            broadcast(vocabulary.processor()),
            vocabulary.may_cut(),
        )
    else:
        make_counter = partial(
            _make_tokenizer_counter,
            broadcast(vocabulary.tokenizer()),
            bool(vocabulary.word_rule()),
        )
    with_counts = annotate(
        docs, text, make_counter, "n_bytes bigint, n_tokens bigint", CACHE_LOOKUP_BYTES
    )
    return with_counts.drop("over_limit").withColumn(
        "over_limit", col("n_tokens") > limit
    )


def _make_tokenizer_counter(tokenizer: Broadcast, can_split: bool) -> BatchFunction:
    # Spark gives each task one core, so the library's own threads would only waste memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def count_fragment_tokens(fragments: pa.Array) -> pa.Array:
        strings = fragments.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encodings = tokenizer.value.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array(np.fromiter(map(len, encodings), np.int32, len(strings)))

    length_cache = FragmentCache(count_fragment_tokens, pa.int32())

    def count_batch(texts: pa.Array) -> pa.Array:
        if can_split:
            fragments, bounds = split_into_fragments(texts)
        else:
            fragments = texts.cast(pa.binary())
            bounds = np.arange(len(texts) + 1)
        return _sum_counts_per_text(texts, length_cache(fragments).to_numpy(), bounds)

    return count_batch


def _make_sentencepiece_counter(processor: Broadcast, can_split: bool) -> BatchFunction:
    def count_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            list(split_into_chunks(text)) if can_split else [text]
            for text in texts.to_pylist()
        ]
        chunk_array = pa.array(chunks, pa.list_(pa.string()))
        lengths = []
        for batch in split_by_bytes(chunk_array.values, MAX_BATCH_BYTES):
            lengths += map(
                len, processor.value.encode(batch.to_pylist(), num_threads=1)
            )
        return _sum_counts_per_text(
            texts, np.array(lengths), chunk_array.offsets.to_numpy()
        )

    return count_batch


def _sum_counts_per_text(
    texts: pa.Array, lengths: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Return each text's byte and token counts, summing its parts' ``lengths`` by ``bounds``."""
    return struct_array(
        n_bytes=np.diff(ragged.to_flat_bytes(texts)[1]),
        n_tokens=ragged.segment_sums(lengths, bounds),
    )
