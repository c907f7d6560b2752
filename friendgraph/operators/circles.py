"""Circles of friends: the largest groups in which all are friends with one another (maximal cliques).

Friend pairs are oriented from the user with fewer friends to the one with more, as for triangles. Each circle is found at
its first member in that order, among that member's later friends, of which nobody has more than about sqrt(2 * pairs). A group is
no circle if an earlier user is friends with all of it. All that is needed of the earlier users is which of the later friends
they know, so users who know the same ones count once, and a popular user, who has many earlier friends but few later ones,
is no larger a task than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from friendgraph.operators.triangles import closed_pairs
from friendgraph.session import save_and_read


def maximal_groups(knows: dict[int, int], outside: list[int]) -> Iterator[int]:
    """Every group of nodes that all know one another and to which no node, nor any outsider, could be added.

    A group, the nodes that a node knows and those that an outsider knows are sets of bits. Groups grow node by node. Nodes
    known to the best connected candidate or outsider are passed over, as a group without it could still take it in.
    """
    everyone = sum(1 << node for node in knows)
    waiting = [(0, everyone, 0, outside)]
    while waiting:
        group, open_to, done, outside = waiting.pop()
        if not open_to:
            if not done and not outside:
                yield group
            continue
        known = max([knows[node] for node in bits(open_to | done)] + outside, key=lambda mask: (mask & open_to).bit_count())
        for node in bits(open_to & ~known):
            mine = knows[node]
            waiting.append((group | 1 << node, open_to & mine, done & mine, [mask for mask in outside if mask >> node & 1]))
            open_to &= ~(1 << node)
            done |= 1 << node


def bits(mask: int) -> Iterator[int]:
    while mask:
        lowest = mask & -mask
        yield lowest.bit_length() - 1
        mask ^= lowest


def circles_from(rows: pa.Table) -> pa.Table:
    """The circles whose first member is `root`, from what its later friends and the earlier users know of one another."""
    root = rows["root"][0].as_py()
    known = list(zip(rows["node"].to_pylist(), rows["later"].to_pylist(), rows["earlier"].to_pylist()))
    inside = [(node, later) for node, later, earlier in known if not earlier]
    users = sorted({user for node, later in inside for user in (node, *later)})
    place = {user: i for i, user in enumerate(users)}
    knows = dict.fromkeys(range(len(users)), 0)
    for node, later in inside:
        for other in later:
            knows[place[node]] |= 1 << place[other]
            knows[place[other]] |= 1 << place[node]
    outside = [sum(1 << place[user] for user in later if user in place) for _, later, earlier in known if earlier]
    found = [sorted([root, *(users[i] for i in bits(group))]) for group in maximal_groups(knows, outside)]
    return pa.table({"members": pa.array(found, pa.list_(pa.int64()))})


def friend_circles_of(pairs: DataFrame) -> DataFrame:
    """members (ascending), n_members: every circle of three or more users, once; no triangles give no rows."""
    closed = closed_pairs(save_and_read(pairs, "circle-pairs"))
    shared = save_and_read(closed.select("a", "b", F.sort_array("members").alias("later")), "later-friends")
    inside = shared.select(F.col("a").alias("root"), F.col("b").alias("node"), "later", F.lit(False).alias("earlier"))
    # only users with later friends who know one another can be the first of a circle
    earlier = (shared.select(F.col("b").alias("root"), "later").distinct()
               .join(shared.select(F.col("a").alias("root")).distinct(), "root", "left_semi")
               .select("root", F.col("root").alias("node"), "later", F.lit(True).alias("earlier")))
    found = inside.unionByName(earlier).groupBy("root").applyInArrow(circles_from, "members array<bigint>")
    return found.select("members", F.size("members").alias("n_members"))
