"""Pure-Python reference implementations of the recommenders, using all-pairs user comparison."""

from collections import Counter, defaultdict
from fractions import Fraction


def group_items_by_user(pairs):
    """Map each user to their set of items."""
    items_by_user = defaultdict(set)
    for user, item in pairs:
        items_by_user[user].add(item)
    return dict(items_by_user)


def find_nearest_neighbors(items_by_user, k, hot_item_threshold=None):
    """Return each user's top ``k`` (neighbor, similarity) pairs, ranked by Jaccard similarity."""
    item_counts = Counter(item for items in items_by_user.values() for item in items)
    hot_items = {
        item
        for item, count in item_counts.items()
        if hot_item_threshold and count >= hot_item_threshold
    }
    neighbors_by_user = {}
    for user, user_items in items_by_user.items():
        overlaps = {
            other: len(user_items & items - hot_items)
            for other, items in items_by_user.items()
            if other != user
        }
        scores = [
            (other, Fraction(n, len(user_items) + len(items_by_user[other]) - n))
            for other, n in overlaps.items()
            if n
        ]
        neighbors_by_user[user] = sorted(
            scores, key=lambda entry: (-entry[1], entry[0])
        )[:k]
    return neighbors_by_user


def recommend_by_votes(items_by_user, neighbors, top_n, excluded_items=()):
    """Return the top (item, votes) pairs, ranked by the number of neighbors that have each item."""
    votes = Counter(
        item
        for neighbor in neighbors
        for item in items_by_user[neighbor]
        if item not in excluded_items
    )
    return sorted(votes.items(), key=lambda entry: (-entry[1], entry[0]))[:top_n]


def recommend_by_neighbor_order(items_by_user, neighbors, top_n):
    """Return the neighbors' first ``top_n`` distinct items, ordered by neighbor rank and then item ID."""
    return list(
        dict.fromkeys(
            item for neighbor in neighbors for item in sorted(items_by_user[neighbor])
        )
    )[:top_n]
