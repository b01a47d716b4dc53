"""Product transition graph and PageRank, based on customers' consecutive purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, when

from tillbook.functions.columns import union_all
from tillbook.plans.joins import SALT, Salting, skew_safe_join
from tillbook.plans.ordering import add_running_sums_and_lags
from tillbook.plans.probing import is_broadcastable
from tillbook.plans.staging import stage

_ITERATIONS_PER_PLAN = 5


def build_purchase_edges(orders: DataFrame) -> DataFrame:
    """Build (source, target, weight) edges that count customers' consecutive orders of different products."""
    history = add_running_sums_and_lags(
        orders.select(
            "customer_id", "order_date", "order_id", col("product_id").alias("target")
        ),
        ["order_date", "order_id"],
        partition_by=["customer_id"],
        lags={"source": "target"},
    )
    return (
        history.filter("source <> target")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def compute_product_pagerank(
    orders: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank for every ordered product over `build_purchase_edges`. Scores sum to 1.

    A virtual teleport node with a null id holds the uniformly redistributed score: the teleport
    probability plus the contribution of dangling nodes. Each iteration is then a single join and sum, so
    several can run in one query plan without an action to total the dangling nodes' scores.
    """
    edges = stage(build_purchase_edges(orders))
    products = stage(_sum_edge_weights(orders, edges))
    product_count, dangling_count = products.agg(
        count("*"), count_if(col("outgoing_weight") == 0)
    ).first()
    uniform_share = 1 / max(product_count, 1)

    transitions = stage(
        _build_transition_matrix(edges, products, uniform_share, damping)
    )
    salting = Salting.probed(transitions, ["source"], spread="target")
    transitions = salting.split(transitions).withColumnsRenamed(
        {"source": "origin", SALT: "origin_salt"}
    )
    if is_broadcastable(transitions):
        # Reuse one broadcast across all iterations in a plan instead of broadcasting the scores in each.
        transitions = broadcast(transitions)

    teleport_row = _build_teleport_row(
        orders, score=1 - damping + damping * dangling_count * uniform_share
    )
    scores = union_all(
        [
            products.select("product_id", lit(uniform_share)).toDF("source", "score"),
            teleport_row,
        ]
    )
    join_condition = col("origin").eqNullSafe(col("source")) & (
        col("origin_salt") == col(SALT)
    )
    teleport_score = when(col("target").isNull(), 1 - damping).otherwise(0.0)
    new_score = F.sum(col("score") * col("share")) + teleport_score
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            scores = stage(scores)
        contributions = transitions.join(salting.repeat(scores), join_condition)
        scores = contributions.groupBy("target").agg(new_score).toDF("source", "score")
    return scores.toDF("product_id", "score").join(
        products.drop("outgoing_weight"), "product_id"
    )


def _sum_edge_weights(orders: DataFrame, edges: DataFrame) -> DataFrame:
    node_dfs = [
        orders.select("product_id"),
        edges.selectExpr("source AS product_id", "weight AS outgoing_weight"),
        edges.selectExpr("target AS product_id", "weight AS incoming_weight"),
    ]
    weight_cols = ["outgoing_weight", "incoming_weight"]
    return (
        union_all(node_dfs)
        .groupBy("product_id")
        .agg(*(F.sum(name).alias(name) for name in weight_cols))
        .fillna(0)
    )


def _build_transition_matrix(
    edges: DataFrame, products: DataFrame, uniform_share: float, damping: float
) -> DataFrame:
    """Build (source, target, share) rows: the fraction of the source's score sent to the target per iteration."""
    sources = products.selectExpr("product_id AS source", "outgoing_weight")
    edge_transitions = skew_safe_join(edges, sources, "source", spread="target").select(
        "source",
        "target",
        (damping * col("weight") / col("outgoing_weight")).alias("share"),
    )
    from_teleport = products.select(
        col("product_id").alias("target"), lit(uniform_share).alias("share")
    )
    to_products = union_all([edge_transitions, from_teleport])
    dangling_nodes = products.filter("outgoing_weight = 0").selectExpr(
        "product_id AS target"
    )
    to_dangling = skew_safe_join(
        to_products,
        dangling_nodes,
        "target",
        "left_semi",
        spread="source",
        skew_of=edges,
    )
    # A zero-weight self-loop keeps the teleport node in the scores when there are no dangling nodes.
    to_teleport = union_all(
        [to_dangling, _build_teleport_row(edges, share=0.0)]
    ).groupBy("source")
    return union_all(
        [to_products, to_teleport.agg((damping * F.sum("share")).alias("share"))]
    )


def _build_teleport_row(df: DataFrame, **values: float) -> DataFrame:
    """Build a single row of `values` for the teleport node. A later union fills its id columns with nulls."""
    return df.sparkSession.range(1, numPartitions=1).select(
        *(lit(v).alias(k) for k, v in values.items())
    )
