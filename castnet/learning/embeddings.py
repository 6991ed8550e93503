"""Node embeddings that place performers with shared collaborators close together."""

import math

from pyspark.sql import DataFrame

from castnet.graph.network import Network, iterate_with_checkpoints, unrolled_array
from castnet.operators.reduce import summarize

# Approximate limit on vector elements per block of performers. One task aggregates each block.
NUMBERS_PER_BLOCK = 1 << 24
MIN_BLOCKS = 6

# L2-normalises the `embedding` column.
_UNIT_VECTOR = """transform(
    array(sqrt(aggregate(embedding, 0D, (total, x) -> total + x * x))),
    length -> transform(embedding, x -> if(length > 0, x / length, x)))[0]"""


def performer_embeddings(
    network: Network, dimensions: int = 64, iterations: int = 3, seed: int = 0
) -> DataFrame:
    """Return `(slug, embedding)` with unit vectors whose dot product measures network proximity.

    Each node starts from a random vector, determined by slug and seed, which each iteration
    replaces with a weighted sum of its own and its neighbours' vectors. This is a random projection
    of the network's multi-step proximity matrix (Chen et al., 2019). A sender's influence is scaled
    by the inverse square root of its strength, so hubs do not collapse all embeddings to one point.

    Each vector is shuffled once per destination block, and only then expanded to individual edges.
    """
    self_loops = network.performers.selectExpr(
        "slug AS src", "slug AS dst", "1L AS weight"
    )
    num_blocks = max(
        MIN_BLOCKS,
        math.ceil(network.performers.count() * dimensions / NUMBERS_PER_BLOCK),
    )
    arcs = network.arcs.unionByName(self_loops).selectExpr(
        "src",
        f"pmod(hash(dst), {num_blocks}) AS block",
        "struct(dst AS slug, weight) AS receiver",
    )
    routes = summarize(
        arcs, ["src", "block"], receivers="sort_array(collect_list(receiver))"
    )
    random_vector = unrolled_array(
        f"xxhash64({int(seed)}L, {{i}}, sender) / {2.0**63!r}D", dimensions
    )

    def update_embeddings(state: DataFrame) -> DataFrame:
        messages = messenger.send(state).withColumnRenamed("slug", "block")
        messages = messages.repartitionById(num_blocks, "block")
        if "embedding" not in state.columns:
            # Initial vectors are derived from the slugs, so they do not need to be shuffled.
            messages = messages.selectExpr("*", f"{random_vector} AS embedding")
        aggregated = summarize(
            messages.selectExpr("block", "influence", "embedding", "inline(receivers)"),
            ["block", "slug"],
            embedding=unrolled_array(
                "sum(weight * influence * embedding[{i}])", dimensions
            ),
            influence="pow(sum(weight), -0.5)",
        )
        return aggregated.selectExpr(
            "slug", "influence", f"{_UNIT_VECTOR} AS embedding"
        )

    initial_state = network.degrees.selectExpr(
        "slug", "pow(strength + 1, -0.5) AS influence"
    )
    if iterations < 1:
        initial_state = initial_state.selectExpr(
            "slug", "slug AS sender", f"{random_vector} AS embedding"
        )
    with network.messenger(routes.withColumnRenamed("block", "dst")) as messenger:
        embeddings = iterate_with_checkpoints(
            update_embeddings, initial_state, iterations
        )
    return embeddings.selectExpr("slug", "cast(embedding AS array<float>) AS embedding")
