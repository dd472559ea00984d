import hashlib
import random
from collections import Counter, defaultdict

import pytest

from disclosure_signals.llm import prefix_trie


def made_up_turns():
    """Chat turns invented for the test: few different ones, so that many conversations begin alike."""
    draw = random.Random(5)
    rows = [(c, t, draw.choice(["user", None]), draw.choice(["yes", "no", "é", "", None]))
            for c in range(300) for t in range(draw.choice([1, 2, 3, 5]))]
    rows += [(c, t, "user", "same") for c in range(300, 420) for t in range(4)]
    rows += [(500, t, "user", f"turn {t}") for t in range(3000)] + [(501, t, "user", f"turn {t}") for t in range(2990)]
    return rows + [(502, None, "user", "first"), (502, 0, "user", "second"), (502, 0, "user", "second")]


def plain_trie(turns, empty):
    paths = defaultdict(list)
    for key, turn, role, text in turns:
        paths[key].append((-1 if turn is None else turn, role or "", text or ""))
    paths = {k: tuple(t[1:] for t in sorted(v)) for k, v in paths.items()} | {k: () for k in empty}
    members, names = defaultdict(list), {}
    for key, path in sorted(paths.items()):
        place = 0
        members[place].append(key)
        for turn in path:
            place = names.setdefault((place, turn), len(names) + 1)
            members[place].append(key)
    above = {place: (parent, turn) for (parent, turn), place in names.items()}
    ends = defaultdict(list)
    for key, path in sorted(paths.items()):
        place = 0
        for turn in path:
            place = names[place, turn]
        ends[place].append(key)
    children = Counter(parent for parent, _ in above.values())
    leaves, saved, depth = Counter(), Counter(), {0: 0}
    for place in sorted(above):
        depth[place] = depth[above[place][0]] + 1
    for place in sorted(members, reverse=True):
        leaves[place] += not children[place]
        if place:
            parent, (_, text) = above[place]
            saved[place] += (len(members[place]) - 1) * len(text.encode())
            leaves[parent] += leaves[place]
            saved[parent] += saved[place]
    return Counter((m[0], depth[p], members[above[p][0]][0] if p else None, len(m), children[p], leaves[p], saved[p],
                    hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()) for p, m in members.items())


@pytest.mark.parametrize("ranges", [1, 8, 60])
def test_nodes_equal_a_trie_built_turn_by_turn(spark, ranges):
    turns, empty = made_up_turns(), [600, 601]
    table = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, depth int")
    names = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    before = [spark.conf.get(name) for name in names]
    spark.conf.set(names[0], ranges)
    spark.conf.set(names[1], False)
    try:
        got = prefix_trie.prefix_trie(table, spark.createDataFrame([(k,) for k in empty], "conv_id long")).collect()
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
    assert Counter(map(tuple, got)) == plain_trie(turns, empty)


def test_without_turns_or_names(spark):
    table = spark.createDataFrame([(None, 0, "user", "hello"), (3, 0, "user", "hello")],
                                  "conv_id long, turn long, role string, text string")
    assert {(r.conv_id, r.depth, r.n_convs) for r in prefix_trie.prefix_trie(table).collect()} == {(3, 0, 2), (3, 1, 2)}
    assert prefix_trie.prefix_trie(table.limit(0)).count() == 0
    only = prefix_trie.prefix_trie(table.limit(0), spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert [(r.conv_id, r.depth, r.n_leaves, r.parent_conv_id) for r in only] == [(4, 0, 1, None)]
