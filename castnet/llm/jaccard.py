"""An exact Jaccard self-join on word shingles, with the connected components of its links.

Only texts that share a prefix signature can be linked. Candidate pairs are not enumerated, as that
would be quadratic in the size of a group of near-duplicates:

1. Exact duplicates are collapsed into one text.
2. Each text is verified against one leader, the most central text that shares a signature with
   it. A leader's texts form two clusters (the `clan` column): those linked to it, and the rest.
3. Clusters that share a signature and pass the size filter are verified against each other in
   tiles of bounded size. A linked cluster is already connected, so it skips its own tiles unless
   links are being counted. Each tile returns a spanning forest rather than all matching pairs.

Shingles are compared by 64-bit hashes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castnet.graph.groups import network_components
from castnet.graph.network import Network
from castnet.llm.arrays import Batches, distinct, look_up
from castnet.llm.blocks import Blocks
from castnet.llm.documents import ROW_KEY, TEXT_BYTES, join_decisions
from castnet.llm.prefixes import Similarity, describe_sets
from castnet.operators.reduce import summarize
from castnet.operators.skew import salted_join
from castnet.sources.scratch import release_shuffles, stage

# Clusters are split into cells of about CELL_SHINGLES; each text counts as at least MIN_SHINGLES.
CELL_SHINGLES = 1 << 16
MIN_SHINGLES = 128
COLUMNS_PER_PRODUCT = 4096


def jaccard_join(
    docs: DataFrame, similarity: Similarity = Similarity(), count_links: bool = True
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id, n_links)` for every row.

    Documents are compared by their distinct word shingles, with A-Z lowercased. A text shorter
    than a shingle yields one shingle, and a text without words has no links. `component_id` is the
    smallest id in the connected component, or null if all its ids are null. `n_links` counts the
    other directly linked rows, including duplicates. Counting must verify every link, whereas
    components need only a subset; the column is omitted if `count_links` is false.
    """
    joined = _find_components(docs, similarity, count_links)
    return joined.select(
        "row_key.doc_id", "n_shingles", "component_id", *["n_links"] * count_links
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, with all its columns.

    Rows with the same id and text are deduplicated, even if they have no words.
    """
    canonical_keys = (
        _find_components(docs, similarity, count_links=False)
        .filter("is_first")
        .select("row_key")
    )
    return (
        join_decisions(docs, canonical_keys.distinct())
        .dropDuplicates(["row_key"])
        .select("row.*")
    )


def _find_components(
    docs: DataFrame, similarity: Similarity, count_links: bool
) -> DataFrame:
    keyed_docs = docs.selectExpr(ROW_KEY, f"{TEXT_BYTES} AS text")
    digests = stage(
        keyed_docs.selectExpr("row_key", "unhex(sha2(text, 256)) AS digest")
    )
    first_row_expr = "min(struct(row_key.doc_id IS NULL, row_key)).row_key"
    distinct_texts = summarize(
        digests, ["digest"], row_key=first_row_expr, copies="count(*)"
    )
    shingle_sets = describe_sets(Blocks.deal(keyed_docs), distinct_texts, similarity)
    shingle_sets = stage(
        shingle_sets.withColumn("vertex", F.monotonically_increasing_id())
    )
    release_shuffles(docs)

    indexed = shingle_sets.filter("size(signatures) > 0")
    cells = stage(_build_cluster_cells(indexed, _assign_leaders(indexed), similarity))
    tiles = _tiles(
        _find_candidate_cluster_pairs(indexed, cells, similarity, count_links), cells
    )
    verified_edges = stage(
        tiles.mapInArrow(
            partial(_verify_candidates, similarity),
            "src bigint, dst bigint, weight bigint",
        )
    )
    release_shuffles(docs)
    leader_edges = cells.filter("clan.linked").selectExpr(
        "explode(members.vertex) AS src", "clan.leader AS dst", "0L AS weight"
    )
    components = network_components(
        Network.from_ties(leader_edges.unionByName(verified_edges))
    )
    labeled = stage(
        shingle_sets.drop("shared", "signatures")
        .join(components.withColumnRenamed("slug", "vertex"), "vertex", "left")
        .withColumn("component", F.coalesce("component", "vertex"))
    )
    first_text_expr = "min(struct(first_id IS NULL, first_id, digest))"
    canonical_texts = summarize(labeled, ["component"], first=first_text_expr)
    enriched = salted_join(labeled, canonical_texts, ["component"])
    if count_links:
        degrees = summarize(verified_edges, ["src"], others="sum(weight)").toDF(
            "vertex", "others"
        )
        n_links = F.expr("if(size = 0, 0, copies - 1 + coalesce(others, 0))")
        enriched = enriched.join(degrees, "vertex", "left").withColumn(
            "n_links", n_links
        )
    return salted_join(digests, enriched, ["digest"]).selectExpr(
        "*",
        "size AS n_shingles",
        "if(size = 0, row_key.doc_id, first.first_id) AS component_id",
        "size = 0 OR digest = first.digest AND row_key.doc_id <=> first.first_id AS is_first",
    )


def _assign_leaders(indexed: DataFrame) -> DataFrame:
    """Return `(vertex, load, leader)` for each text that shares a signature with another."""
    postings = indexed.selectExpr(
        "vertex",
        f"greatest(size, {MIN_SHINGLES}) AS load",
        "centrality",
        "explode(signatures) AS signature",
    )
    leaders = summarize(
        postings, ["signature"], best="max(struct(centrality, vertex))", n="count(*)"
    )
    candidates = salted_join(
        postings.drop("centrality"), leaders.filter("n > 1"), ["signature"]
    )
    return stage(summarize(candidates, ["vertex", "load"], leader="max(best).vertex"))


def _build_cluster_cells(
    indexed: DataFrame, assignments: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return `(clan, cell, members)`, replicating each leader to its cells for verification."""
    cell_counts = summarize(
        assignments, ["leader"], cells=f"ceil(sum(load) / {CELL_SHINGLES})"
    )
    member_cells = salted_join(assignments, cell_counts, ["leader"]).selectExpr(
        "vertex",
        "leader",
        "cells",
        "pmod(xxhash64(vertex), cells) AS cell",
        "false AS guest",
    )
    leader_replicas = cell_counts.selectExpr(
        "leader AS vertex",
        "*",
        "explode(sequence(0, cells - 1)) AS cell",
        "true AS guest",
    )
    shingle_sets = indexed.selectExpr(
        "vertex", "struct(vertex, size, copies, shared) AS member"
    )
    grouped = summarize(
        member_cells.unionByName(leader_replicas).join(shingle_sets, "vertex"),
        ["leader", "cells", "cell"],
        head="any_value(if(guest, member, NULL), true)",
        members="collect_list(if(guest, NULL, member))",
    )

    def is_linked_to_leader(member):
        overlap = F.size(F.array_intersect(member["shared"], "head.shared")).cast(
            "long"
        )
        return similarity.links(overlap, member["size"], F.col("head.size"))

    return (
        grouped.withColumn("verdicts", F.transform("members", is_linked_to_leader))
        .withColumn("linked", F.expr("explode(array_distinct(verdicts))"))
        .selectExpr(
            "struct(cells, leader, linked) AS clan",
            "cell",
            "filter(members, (member, at) -> verdicts[at] = linked) AS members",
        )
    )


def _find_candidate_cluster_pairs(
    indexed: DataFrame, cells: DataFrame, similarity: Similarity, count_links: bool
) -> DataFrame:
    """Return the `(clan, other_clan)` cluster pairs that may contain undiscovered links."""
    numerator, denominator = similarity.ratio.as_integer_ratio()
    # Upper bound on the size of a set a text can link to, assuming all its shared shingles match.
    max_size_expr = f"bigint(size(shared)) * {numerator + denominator} div {numerator} - size AS reach"
    members = cells.selectExpr("clan", "inline(members)").selectExpr(
        "clan", "vertex", "size", max_size_expr
    )
    postings = members.join(
        indexed.select("vertex", "signatures"), "vertex"
    ).selectExpr("clan", "size", "reach", "explode(signatures) AS signature")
    index = summarize(
        postings, ["signature", "clan"], size="min(size)", reach="max(reach)"
    )
    other_index = index.toDF("signature", "other_clan", "other_size", "other_reach")
    needs_verification = (
        f"clan < other_clan OR clan = other_clan AND ({count_links} OR NOT clan.linked)"
    )
    pairs = index.join(other_index, "signature").filter(needs_verification)
    pairs = pairs.filter("reach >= other_size AND other_reach >= size")
    return pairs.select("clan", "other_clan").distinct()


def _tiles(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    tiles = (
        pairs.withColumn("cell", F.expr("explode(sequence(0, clan.cells - 1))"))
        .withColumn("first_cell", F.expr("if(clan = other_clan, cell, 0)"))
        .withColumn(
            "other_cell", F.expr("explode(sequence(first_cell, other_clan.cells - 1))")
        )
    )
    other_cells = cells.toDF("other_clan", "other_cell", "other_members")
    tiles = tiles.join(cells, ["clan", "cell"]).join(
        other_cells, ["other_clan", "other_cell"]
    )
    return tiles.select("members", "other_members")


def _verify_candidates(similarity: Similarity, batches: Batches) -> Batches:
    """Yield a spanning forest edge per linked text in a tile, weighted by its linked row count."""
    for batch in batches:
        tiles = zip(batch["members"], batch["other_members"])
        edges = np.hstack(
            [_verify_tile(similarity, a.values, b.values) for a, b in tiles]
        )
        yield pa.record_batch(list(edges), names=["src", "dst", "weight"])


def _verify_tile(
    similarity: Similarity, rows: pa.Array, columns: pa.Array
) -> np.ndarray:
    (row_ids, row_sizes, row_copies), (column_ids, column_sizes, column_copies) = (
        [side.field(name).to_numpy() for name in ("vertex", "size", "copies")]
        for side in (rows, columns)
    )
    overlaps = _intersection_sizes(rows.field("shared"), columns.field("shared"))
    is_self_pair = row_ids[:, None] == column_ids
    linked = (
        similarity.links(overlaps, row_sizes[:, None], column_sizes) & ~is_self_pair
    )

    unlabeled = np.iinfo(np.int64).max
    row_labels, prev_labels = row_ids, None
    while not np.array_equal(row_labels, prev_labels):
        column_labels = np.where(linked, row_labels[:, None], unlabeled).min(axis=0)
        prev_labels = row_labels
        row_labels = np.where(linked, column_labels, unlabeled).min(axis=1)

    row_edges = np.stack([row_ids, row_labels, linked @ column_copies])
    # When a cell is compared with itself, the row edges already count every link.
    column_edges = np.stack(
        [column_ids, column_labels, row_copies @ linked * (not is_self_pair.any())]
    )
    return np.hstack(
        [row_edges[:, linked.any(axis=1)], column_edges[:, linked.any(axis=0)]]
    )


def _intersection_sizes(rows: pa.ListArray, columns: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the sets in `rows` and `columns`."""
    sides = [(side, side.flatten().to_numpy()) for side in (rows, columns)]
    common = np.intersect1d(
        *(distinct(shingles) for _, shingles in sides), assume_unique=True
    )
    overlaps = np.zeros((len(rows), len(columns)), np.int64)
    for start in range(0, len(common), COLUMNS_PER_PRODUCT):
        chunk = common[start : start + COLUMNS_PER_PRODUCT]
        matrices = []
        for side, shingles in sides:
            set_indices = np.repeat(
                np.arange(len(side)), side.value_lengths().to_numpy()
            )
            matrix = np.zeros((len(side), len(chunk) + 1), np.float32)
            matrix[
                set_indices, look_up(chunk, np.arange(len(chunk)), shingles, len(chunk))
            ] = 1
            matrices.append(matrix[:, :-1])
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps
