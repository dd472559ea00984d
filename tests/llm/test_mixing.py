from disclosure_signals.llm import mixing
from disclosure_signals.llm.running import running_totals

ROWS = [(k, "word " * (k % 50), ["a", "b", "c", None][k % 4 if k % 3 else 0]) for k in range(400)]
ODD = [(None, "one two", "b"), (7, "again", "d"), (7, "again", "d"), (9, None, "e"), (10, "\t \n", "e"),
       (11, "long " * 50_000, "f")]


def plain_targets(sizes, weights, most):
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, free, targets = sum(sizes.values()), set(names), {}
    while over := [s for s in free if left * weight[s] / sum(weight[f] for f in free) > most * sizes[s]]:
        targets |= {s: most * sizes[s] for s in over}
        free -= set(over)
        left = sum(sizes.values()) - sum(targets.values())
    return targets | {s: left * weight[s] / sum(weight[f] for f in free) for s in free}


def test_sources_meet_their_targets(spark):
    rows = ROWS + ODD
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, size string")
    got = mixing.mix_sources(documents).join(documents.select("doc_id", "source").distinct(), "doc_id").collect()
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets = plain_targets(sizes, (5, 2, 1), 3)
    for source in sizes:
        own = [r for r in got if r.source == source and r.source_size == sizes[source]]
        assert all(abs(r.target - targets[source]) < 1e-6 * (1 + r.target) for r in own)
    every = mixing.mix_sources(documents).collect()
    assert len(every) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in every)
    assert abs(sum(r.taken for r in every) - sum(sizes.values())) <= len(sizes)
    assert sorted(map(str, every)) == sorted(map(str, mixing.mix_sources(documents.repartition(5)).collect()))
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def test_complete_epochs_come_first_and_quality_decides_the_rest(spark):
    rows = [(k, "word " * 10, "a" if k < 1000 else "b") for k in range(2000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    quality = spark.createDataFrame([(k, 9.0) for k in range(0, 2000, 2)], "doc_id long, weight double")
    got = {r.doc_id: r.taken for r in mixing.mix_sources(documents, quality, weights=(3, 1)).collect()}
    first, second = ([got[k] for k in range(at, at + 1000)] for at in (0, 1000))
    assert sum(first) == 15_000 and min(first) == 10 and sum(second) == 5_000
    good, others = (sum(got[k] for k in range(1000 + odd, 2000, 2)) for odd in (0, 1))
    assert good > 3 * others


def test_running_totals(spark):
    rows = [("a" if k % 3 else None, k % 7, k) for k in range(1000)]
    table = spark.createDataFrame(rows, "name string, place int, value long")
    got = {r.value: r.before for r in running_totals(table, ["place", "value"], "value", within="name").collect()}
    for name in ("a", None):
        before = 0
        for _, _, value in sorted((r for r in rows if r[0] == name), key=lambda r: r[1:]):
            assert got[value] == before
            before += value
