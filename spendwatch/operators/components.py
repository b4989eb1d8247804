"""Connected components by randomised contraction.

In each iteration, every node merges into the neighbour with the lowest hash. Rehashing each time
removes a constant fraction of the nodes regardless of graph shape, so even a long chain needs
only O(log n) iterations on a shrinking graph (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020). Neighbours are found through shared links without generating
pairwise edges, so a link with a million nodes costs a million rows and a single iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, xxhash64

from spendwatch.operators.joins import lookup
from spendwatch.operators.skew import Sample
from spendwatch.sources.scratch import stage


def connected_components(memberships: DataFrame) -> DataFrame:
    """Assign a ``component`` to each ``node`` that shares a ``link`` with another node.

    Each component is identified by one of its nodes. ``memberships`` must have non-null ``node``
    and ``link`` columns, and may contain duplicates.
    """
    memberships = stage(memberships.select("node", "link").distinct())
    return _contract(memberships, Sample.of(memberships), depth=0)


def _contract(memberships: DataFrame, sample: Sample, depth: int) -> DataFrame:
    ranked_node = struct(xxhash64(lit(depth), "node").alias("rank"), "node")
    leaders = memberships.groupBy("link").agg(
        F.min(ranked_node).alias("leader"), count("*").alias("size")
    )
    shared_links = leaders.where(col("size") > 1).drop("size")
    linked = stage(lookup(memberships, shared_links, ["link"], "inner", sample=sample))
    row_count = linked.count()
    if row_count == 0:
        return linked.select("node", col("node").alias("component")).limit(0)

    merges = stage(
        linked.groupBy("node").agg(F.min("leader")["node"].alias("component"))
    )
    # Merging nodes only shrinks links, so this sample can be reused in the next iteration.
    sample = Sample.of(linked, row_count)
    contracted = _relabel(linked.drop("leader"), "node", merges, sample).distinct()
    labels = _contract(contracted, sample, depth + 1)
    return stage(_relabel(merges, "component", labels, Sample.of(merges)))


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, sample: Sample
) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    joined = lookup(df, labels.toDF(column, "_label"), [column], sample=sample)
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")
