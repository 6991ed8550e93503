"""Reference graph algorithms on an adjacency dict of performer -> neighbor -> edge weight."""

from collections import Counter
from itertools import permutations

from tests.naive.basics import slugify_cast, read_current_videos


def read_casts(data_dir):
    return {
        url: slugify_cast(video["performers"])
        for url, video in read_current_videos(data_dir).items()
    }


def build_network(casts):
    network = {slug: Counter() for cast in casts for slug in cast}
    for cast in casts:
        for a, b in permutations(cast, 2):
            network[a][b] += 1
    return network


def bfs_distances(network, source):
    """Return the hop distance to each node reachable from the source, nearest first."""
    distances, queue = {source: 0}, [source]
    for slug in queue:
        for neighbor in network[slug]:
            if neighbor not in distances:
                distances[neighbor] = distances[slug] + 1
                queue.append(neighbor)
    return distances


def propagate_scores(network, scores):
    """Return each node's incoming score, distributing scores by edge weight with 0.85 damping."""
    incoming = dict.fromkeys(network, 0.0)
    for slug, neighbors in network.items():
        strength = neighbors.total()
        for neighbor, weight in neighbors.items():
            incoming[neighbor] += 0.85 * scores[slug] * weight / strength
    return incoming


def pagerank(network):
    scores = {slug: 1 / len(network) for slug in network}
    for _ in range(20):
        teleport_mass = 0.15 + 0.85 * sum(
            scores[slug] for slug in network if not network[slug]
        )
        scores = {
            slug: x + teleport_mass / len(network)
            for slug, x in propagate_scores(network, scores).items()
        }
    return scores


def personalized_pagerank(network, seed):
    scores = {slug: float(slug == seed) for slug in network}
    for _ in range(10):
        scores = propagate_scores(network, scores)
        scores[seed] += 0.15
    return scores


def connected_components(network):
    components = {}
    for slug in sorted(network):
        if slug not in components:
            components |= dict.fromkeys(bfs_distances(network, slug), slug)
    return components


def core_numbers(network):
    remaining = {slug: set(neighbors) for slug, neighbors in network.items()}
    cores, k = {}, 0
    while remaining:
        to_remove = [
            slug for slug, neighbors in remaining.items() if len(neighbors) <= k
        ]
        k += not to_remove
        for slug in to_remove:
            cores[slug] = k
            for neighbor in remaining.pop(slug):
                remaining[neighbor].remove(slug)
    return cores


def propagate_labels(network):
    def select_label(slug):
        votes = Counter({labels[slug]: max(network[slug].values(), default=1)})
        for neighbor, weight in network[slug].items():
            votes[labels[neighbor]] += weight
        return min(votes, key=lambda label: (-votes[label], label))

    labels = {slug: slug for slug in network}
    for _ in range(10):
        labels = {slug: select_label(slug) for slug in network}
    return labels


def modularity(network, labels):
    """Return the modularity and the maximum gain from merging two adjacent communities."""
    total_weight = sum(neighbors.total() for neighbors in network.values())
    edge_fractions, volume = Counter(), Counter()
    for slug, neighbors in network.items():
        for neighbor, weight in neighbors.items():
            edge_fractions[labels[slug], labels[neighbor]] += weight / total_weight
            volume[labels[slug]] += weight / total_weight
    gains = (
        2 * (fraction - volume[a] * volume[b])
        for (a, b), fraction in edge_fractions.items()
        if a != b
    )
    return sum(edge_fractions[c, c] - volume[c] ** 2 for c in volume), max(
        gains, default=0
    )


def betweenness(network):
    totals = dict.fromkeys(network, 0.0)
    for source in network:
        distances = bfs_distances(network, source)
        predecessors = {
            s: [p for p in network[s] if distances[p] < distances[s]] for s in distances
        }
        path_counts, dependencies = {}, Counter()
        for slug in distances:
            path_counts[slug] = (
                sum(path_counts[pred] for pred in predecessors[slug]) or 1
            )
        for slug in list(distances)[:0:-1]:
            totals[slug] += dependencies[slug]
            for pred in predecessors[slug]:
                dependencies[pred] += (
                    path_counts[pred] / path_counts[slug] * (1 + dependencies[slug])
                )
    num_pairs = max((len(network) - 1) * (len(network) - 2), 1)
    return {slug: total / num_pairs for slug, total in totals.items()}
