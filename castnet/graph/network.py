"""Graph representation and message passing for iterative algorithms."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from castnet.operators.pairs import count_cooccurrences
from castnet.operators.reduce import summarize
from castnet.operators.skew import Salting, salted_join
from castnet.sources.scratch import checkpoint, stage

STEPS_PER_CHECKPOINT = 5
MIN_ARCS_PER_PARTITION = 10_000


@dataclass(frozen=True)
class Network:
    """An undirected, weighted graph of performers.

    `links (src, dst, weight)` holds each edge once, with `src < dst`, plus a self-loop per
    performer weighted by video count. The algorithms read it repeatedly, so it should be
    materialised; both factory methods do this.
    """

    links: DataFrame

    @classmethod
    def from_casts(cls, casts: DataFrame) -> "Network":
        """Build a network from one row per video, each with sorted, distinct `members`."""
        return cls(stage(count_cooccurrences(casts, "members", with_self=True)))

    @classmethod
    def from_ties(
        cls, ties: DataFrame, performers: DataFrame | None = None
    ) -> "Network":
        """Build a network from `(src, dst, weight)` edges in either direction.

        `performers` optionally supplies additional vertices by `slug`.
        """
        links = ties.selectExpr(
            """stack(3, least(src, dst), greatest(src, dst), if(src = dst, 0L, bigint(weight)),
                        src, src, 0L, dst, dst, 0L) AS (src, dst, weight)"""
        )
        if performers is not None:
            links = links.union(performers.selectExpr("slug", "slug", "0L"))
        return cls(stage(summarize(links, ["src", "dst"], weight="sum(weight)")))

    @cached_property
    def performers(self) -> DataFrame:
        """Vertices as `(slug, videos)`."""
        return self.links.filter("src = dst").selectExpr(
            "src AS slug", "weight AS videos"
        )

    @cached_property
    def ties(self) -> DataFrame:
        """Undirected edges as `(src, dst, weight)`, with `src < dst`."""
        return self.links.filter("src != dst")

    @cached_property
    def arcs(self) -> DataFrame:
        """Every edge in both directions."""
        return symmetrize_edges(self.ties)

    @cached_property
    def arcs_and_loops(self) -> DataFrame:
        """All arcs, plus a self-loop for each performer."""
        return symmetrize_edges(self.links)

    @cached_property
    def degrees(self) -> DataFrame:
        """Each performer's edge count and total edge weight, as `(slug, degree, strength)`."""
        endpoints = self.arcs_and_loops.selectExpr(
            "src AS slug", "if(src = dst, NULL, weight) AS weight"
        )
        return summarize(
            endpoints,
            ["slug"],
            degree="count(weight)",
            strength="coalesce(sum(weight), 0)",
        )

    @cached_property
    def hubs(self) -> Salting:
        """Salting that mitigates skew from high-degree performers in joins on slug."""
        return Salting.measure(self.arcs, ["src"])

    def with_ends(self, edges: DataFrame, vertex_attrs: DataFrame) -> DataFrame:
        """Join `vertex_attrs` to both edge endpoints as the structs `at_src` and `at_dst`."""
        for endpoint in ("src", "dst"):
            endpoint_attrs = vertex_attrs.selectExpr(
                f"slug AS {endpoint}", f"struct(* EXCEPT (slug)) AS at_{endpoint}"
            )
            edges = self.hubs.join(edges, endpoint_attrs, [endpoint])
        return edges

    def on_integers(
        self, algorithm: Callable[..., DataFrame], *args, also: Sequence[str] = ()
    ) -> DataFrame:
        """Run `algorithm` with slugs encoded as integer IDs to make each iteration cheaper.

        The IDs preserve slug order. In the result, `slug` and the columns listed in `also`
        are decoded back to slugs.
        """
        sorted_slugs = self.performers.select("slug").orderBy("slug")
        ids = checkpoint(
            sorted_slugs.selectExpr("slug", "monotonically_increasing_id() AS id")
        )
        links = self.with_ends(self.links, ids)
        links = links.selectExpr("at_src.id AS src", "at_dst.id AS dst", "weight")
        result = algorithm(Network(checkpoint(links)), *args)
        for col_name in also:
            decoded = salted_join(result, ids.toDF("_name", col_name), [col_name])
            result = decoded.drop(col_name).withColumnRenamed("_name", col_name)
        return ids.join(result.withColumnRenamed("slug", "id"), "id").drop("id")

    def messenger(self, arcs: DataFrame | None = None) -> "Messenger":
        """Create a `Messenger` over this network's arcs, or a variant of them given as `arcs`."""
        return Messenger(
            self.arcs if arcs is None else arcs, self.hubs, 2 * self.links.count()
        )


class Messenger:
    """Sends each vertex's state to its neighbours. Use as a context manager.

    The arcs are partitioned, sorted and cached once, so each step shuffles only the state and the
    partially aggregated messages. Lost cache blocks are recomputed from the materialised network.
    If there are too few arcs to fill the shuffle partitions, partitioning is left to adaptive
    query execution, which uses fewer tasks.
    """

    def __init__(self, arcs: DataFrame, hubs: Salting, size: int):
        self._hubs = hubs
        self._keys = hubs.keys(["slug"])
        self._routes = hubs.split(arcs.withColumnRenamed("src", "slug"), ["slug"])
        self._partitions = int(
            arcs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._is_pinned = size >= self._partitions * MIN_ARCS_PER_PARTITION

    def __enter__(self) -> "Messenger":
        if self._is_pinned:
            partitioned = self._routes.repartition(self._partitions, *self._keys)
            self._routes = partitioned.sortWithinPartitions(*self._keys).persist()
            # Materialise the cache; the optimiser only uses its partitioning once it is populated.
            self._routes.count()
        return self

    def __exit__(self, *_) -> None:
        self._routes.unpersist()

    def send(self, state: DataFrame) -> DataFrame:
        """Emit each `state` row once per outgoing arc of its `slug`.

        In the result, `slug` is the recipient and `sender` is the source vertex.
        """
        replicated = self._hubs.replicate(state, ["slug"])
        joined = self._routes.join(
            replicated.hint("merge") if self._is_pinned else replicated, self._keys
        )
        return joined.selectExpr(
            "dst AS slug", "slug AS sender", f"* EXCEPT (dst, {', '.join(self._keys)})"
        )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, without duplicating self-loops."""
    forward = "struct(src, dst)"
    reverse = "struct(dst AS src, src AS dst)"
    endpoints_expr = (
        f"inline(if(src = dst, array({forward}), array({forward}, {reverse})))"
    )
    return edges.selectExpr(endpoints_expr, "* EXCEPT (src, dst)")


def iterate_with_checkpoints(
    step: Callable[[DataFrame], DataFrame], state: DataFrame, iterations: int
) -> DataFrame:
    """Apply `step` to `state` `iterations` times, checkpointing periodically and at the end."""
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % STEPS_PER_CHECKPOINT == 0 or iteration == iterations:
            state = checkpoint(state)
    return state


def unrolled_array(element_template: str, length: int) -> str:
    """Build a SQL array expression by substituting each index for `{i}` in `element_template`.

    With an aggregate as the template, this aggregates arrays element-wise in generated code.
    """
    return f"array({', '.join(element_template.format(i=i) for i in range(length))})"
