"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from itertools import count
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from tickloom.llm.batches import stored

EDGES_PER_TASK = 2_000_000


def connected_components(edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Return `node` and `component` for each node in the materialized `edges`, which have columns `a` and `b`.

    A component is labelled with the id of one of its nodes. Each iteration relabels every node with the id that has
    the smallest hash within two hops, then merges nodes with the same label. A star contracts in one iteration, and
    any graph in a logarithmic number. Each iteration is materialized in `scratch_dir`, which must exist for as long
    as the result is in use.
    """
    components = None
    for iteration in count():
        n_edges = edges.count()
        if not n_edges:
            break
        n_partitions = max(
            ceil(n_edges / EDGES_PER_TASK),
            edges.sparkSession.sparkContext.defaultParallelism,
        )
        labels = _min_label_within_two_hops(edges, iteration, n_partitions, scratch_dir)
        edges = stored(
            _contract_edges(edges, labels).coalesce(n_partitions), "links", scratch_dir
        )
        components = (
            labels
            if components is None
            else _relabel_nodes(components, "component", labels)
        )
    return (
        edges.selectExpr("a AS node", "b AS component")
        if components is None
        else stored(components, "components", scratch_dir)
    )


def _min_label_within_two_hops(
    edges: DataFrame, seed: int, n_partitions: int, scratch_dir: str
) -> DataFrame:
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, component)")
    min_label = min_by("component", xxhash64("component", lit(seed))).alias("component")
    with_self_loops = symmetric_edges.selectExpr(
        "node", "explode(array(node, component)) AS component"
    )
    # Materialize before joining so that skewed partitions from high-degree nodes can be split across tasks.
    one_hop = stored(
        with_self_loops.groupBy("node").agg(min_label).coalesce(n_partitions),
        "neighbours",
        scratch_dir,
    )
    two_hop = (
        _relabel_nodes(symmetric_edges, "component", one_hop)
        .groupBy("node")
        .agg(min_label)
    )
    return stored(two_hop.coalesce(n_partitions), "names", scratch_dir)


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled = _relabel_nodes(_relabel_nodes(edges, "a", labels), "b", labels)
    return (
        relabelled.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = df.join(labels.toDF(column, "new_name"), column, "left")
    return joined.withColumn(column, coalesce("new_name", column)).select(*df.columns)
