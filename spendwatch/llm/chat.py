"""Format conversations as training text with a loss mask, using only native Spark expressions.

Consecutive turns with the same role are merged into one block, separated by ``<more/>``::

    <turn>user
    Is 1 &lt; 2?<more/>Be brief.</turn>
    <turn>assistant
    Yes.</turn>

Every delimiter starts with ``<``, which is always escaped in roles and texts. This prevents a text
from injecting another turn and lets ``parse_turns`` recover the input exactly.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    floor,
    get,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from spendwatch.llm.expressions import let, text_or_empty
from spendwatch.operators import scans
from spendwatch.operators.ordered import OrderedGroups
from spendwatch.operators.skew import Sample
from spendwatch.sources.scratch import stage

OPEN = "<turn>"
MORE = "<more/>"
CLOSE = "</turn>\n"

_TEXT_ESCAPES = (("&", "&amp;"), ("<", "&lt;"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))
_STRIDE = 256


def format_chats(
    turns: DataFrame, trained_role: str = "assistant", part_bytes: int = 1 << 20
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Returns ``conv_id``, ``part``, ``formatted`` and ``loss_spans``: the ``start`` and exclusive
    ``end``, in code points, of each text from ``trained_role``. Each conversation produces one row
    (part 0) unless it exceeds ``part_bytes``. Larger ones are split at turn boundaries into parts
    with increasing numbers, so no single row or task has to hold the whole conversation.

    A null text or role is treated as empty, and a null ``conv_id`` forms its own group. Null turn
    numbers sort last. Ties are broken by role, the first 64 characters of the text and then the
    text's hash. Duplicate rows are kept as separate turns.
    """
    normalized = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    with_offsets = _with_byte_offsets(normalized)
    turn = struct(
        "place",
        _escape(col("role"), _ROLE_ESCAPES).alias("role"),
        _escape(col("text"), _TEXT_ESCAPES).alias("text"),
    )
    parts = with_offsets.groupBy(
        "conv_id", floor(col("place") / part_bytes).alias("part")
    ).agg(sort_array(collect_list(turn)).alias("turns"))
    segments = flatten(
        transform(_merge_consecutive_turns(col("turns")), _build_segments)
    )
    rendered = let(segments, lambda segments: _render(segments, trained_role))
    return parts.select("conv_id", "part", inline(array(rendered)))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of turns, each with an unescaped ``role`` and ``text``."""

    def parse_block(block: Column) -> Column:
        header = substring_index(block, "\n", 1)
        texts = split(substr(block, length(header) + 2), MORE)
        return let(
            _unescape(substr(header, lit(len(OPEN) + 1))),
            lambda role: transform(
                texts,
                lambda text: struct(role.alias("role"), _unescape(text).alias("text")),
            ),
        )

    return flatten(transform(array_remove(split(formatted, CLOSE), ""), parse_block))


def extract_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the concatenated, unescaped text covered by the loss mask."""

    # Indexing by code point scans from the start of the string, so look spans up by chunk instead.
    def extract_span(chunks: Column, span: Column) -> Column:
        first, last = (floor(span[field] / _STRIDE) for field in ("start", "end"))
        chunk_text = array_join(F.slice(chunks, first + 1, last - first + 1), "")
        return substr(
            chunk_text, span["start"] % _STRIDE + 1, span["end"] - span["start"]
        )

    span_texts = let(
        regexp_extract_all(formatted, lit(f"(?s).{{1,{_STRIDE}}}"), 0),
        lambda chunks: transform(loss_spans, lambda span: extract_span(chunks, span)),
    )
    return _unescape(array_join(span_texts, ""))


def _with_byte_offsets(df: DataFrame) -> DataFrame:
    """Add ``place``, the approximate byte offset of each turn within its conversation."""
    # Sort by the text's prefix and hash to keep the range boundaries of a skewed group small.
    sort_keys = ["turn", "role", substring("text", 1, 64), xxhash64("text")]
    sample = Sample.of(df)
    conversations = OrderedGroups(sample, ["conv_id"], sort_keys)
    if conversations.is_split and sample.hot_keys(df.columns) is not None:
        # Duplicate rows can only be split across ranges once they have materialized unique IDs.
        df = stage(df.withColumn("number", monotonically_increasing_id()))
        conversations = OrderedGroups(
            Sample.of(df), ["conv_id"], [*sort_keys, "number"]
        )
    turn_bytes = octet_length("role") + octet_length("text") + len(OPEN + CLOSE)
    return conversations.annotate(df, {"place": scans.sum_before(turn_bytes)})


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into a struct of ``role`` and ``texts``."""

    def is_boundary(index: Column) -> Column:
        return ~get(turns, index - 1)["role"].eqNullSafe(get(turns, index)["role"])

    def build_block(start: Column, end: Column) -> Column:
        texts = F.slice(turns, start + 1, end - start)["text"]
        return struct(turns[start]["role"].alias("role"), texts.alias("texts"))

    def build_blocks(bounds: Column) -> Column:
        n_blocks = size(bounds) - 1
        return zip_with(
            F.slice(bounds, 1, n_blocks), F.slice(bounds, 2, n_blocks), build_block
        )

    return let(F.filter(sequence(lit(0), size(turns)), is_boundary), build_blocks)


def _build_segments(block: Column) -> Column:
    """Pair each text in a block with its ``before`` and ``after`` delimiters."""
    role, texts = block["role"], block["texts"]

    def build_segment(text: Column, index: Column) -> Column:
        prefix = when(index == 0, concat(lit(OPEN), role, lit("\n"))).otherwise(MORE)
        suffix = when(index == size(texts) - 1, CLOSE).otherwise("")
        return struct(
            role.alias("role"),
            prefix.alias("before"),
            text.alias("text"),
            suffix.alias("after"),
        )

    return transform(texts, build_segment)


def _render(segments: Column, trained_role: str) -> Column:
    strings = transform(
        segments, lambda seg: concat(seg["before"], seg["text"], seg["after"])
    )

    def to_span(seg: Column, offset: Column) -> Column:
        start = offset + length(seg["before"])
        span = struct(start.alias("start"), (start + length(seg["text"])).alias("end"))
        return when(seg["role"] == trained_role, span)

    offsets = let(transform(strings, lambda string: length(string)), _prefix_sums)
    return struct(
        array_join(strings, "").alias("formatted"),
        F.filter(zip_with(segments, offsets, to_span), lambda s: s.isNotNull()).alias(
            "loss_spans"
        ),
    )


def _prefix_sums(values: Column) -> Column:
    """Return the exclusive prefix sums, followed by the total.

    Appending copies the array, so the sums are accumulated in chunks of ``_STRIDE`` values.
    """

    def last(sums: Column) -> Column:
        return element_at(sums, -1)

    def append_chunk(sums: Column, start: Column) -> Column:
        chunk_sums = aggregate(
            F.slice(values, start, _STRIDE),
            array(last(sums)),
            lambda acc, value: array_append(acc, last(acc) + value),
        )
        return concat(sums, F.slice(chunk_sums, 2, _STRIDE))

    chunk_starts = sequence(lit(1), size(values), lit(_STRIDE))
    return aggregate(chunk_starts, array(lit(0).cast("bigint")), append_chunk)


def _escape(text: Column, escapes) -> Column:
    return reduce(lambda acc, pair: replace(acc, *map(lit, pair)), escapes, text)


def _unescape(text: Column) -> Column:
    return _escape(text, [pair[::-1] for pair in reversed(_ROLE_ESCAPES)])
