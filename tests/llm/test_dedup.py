import hashlib
import os
import random
from collections import Counter

from disclosure_signals.llm import exact_dedup, minhash, suffix_dedup
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, digest int, component string"


def frame(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(d, t, 1, "x") for d, t in rows], SCHEMA)


def test_exact_groups_and_colliding_digests(spark):
    rows = [(1, "a b"), (2, "ab "), (3, "a  b"), (4, None), (5, ""), (6, " \n"), (7, "xy"), (8, "c"), (9, "c"), (9, "c")]
    expected = {1: (3, 3), 2: (3, 3), 3: (3, 3), 4: (6, 3), 5: (6, 3), 6: (6, 3), 7: (7, 1), 8: (8, 3), 9: (8, 3)}
    for digest in (lambda c: F.sha2(c, 256), lambda c: F.lit("0")):
        found = exact_dedup.deduplicate(frame(spark, rows), digest=digest).collect()
        assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == expected
        assert len(found) == len(rows) and all(r.kept == (r.doc_id == r.keep_id) for r in found)
    kept = exact_dedup.without_duplicates(frame(spark, rows).withColumn("_digest", F.lit(5)))
    assert kept.columns == ["doc_id", "text", "digest", "component", "_digest"]
    assert {r["_digest"] for r in kept.collect()} == {5}
    assert sorted(r.doc_id for r in kept.collect()) == [3, 6, 7, 8]
    assert exact_dedup.deduplicate(frame(spark, [])).count() == 0


def test_exact_state_carries_over(spark, tmp_path):
    first, second = frame(spark, [(1, "abc"), (2, "q")]), frame(spark, [(3, "a bc"), (4, "r")])
    for part, name in ((first, "one"), (second, "two")):
        part.write.parquet(str(tmp_path / name))
    one, two = (spark.read.parquet(str(tmp_path / name)) for name in ("one", "two"))
    state = f"file://{tmp_path}/state"
    exact_dedup.deduplicate(one, state).collect()
    found = exact_dedup.deduplicate(two, state, archive=one.union(two)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == {3: (3, 2), 4: (4, 1)}


def components(rows, size, percent):
    """Brute force: every pair of documents."""
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    label = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] > label[b]:
                    label[a], changed = label[b], True
    return {key: (len(sets[key]), label[key]) for key in sets}


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    source = [f"w{rng.randrange(5000)}" for _ in range(60)]
    rows = [(0, None), (1, ""), (2, "one"), (3, "ONE"), (4, "one two"), (5, " ".join(source))]
    for key in range(6, 150):  # edited copies at about the threshold, linked mostly through their source
        words = list(source) if key % 3 else [f"v{rng.randrange(5000)}" for _ in range(rng.randrange(1, 30))]
        for _ in range(rng.randrange(0, 5)):
            words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
        rows.append((key, " ".join(words)))
    found = minhash.near_duplicates(frame(spark, rows + rows[5:7]), words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(rows, 2, 80)
    assert minhash.near_duplicates(frame(spark, [])).count() == 0


def test_loser_tree_merges_front_coded_runs():
    rng = random.Random(3)
    for _ in range(200):
        runs = [sorted(bytes(rng.choice(b"ab") for _ in range(rng.randrange(8))) for _ in range(rng.randrange(9)))
                for _ in range(rng.randrange(1, 7))]
        merged = list(suffix_dedup.merge_runs([suffix_dedup.front_code(run) for run in runs]))
        assert [m[3] for m in merged] == sorted(s for run in runs for s in run)
        assert all(m[2] == len(os.path.commonprefix([a[3], m[3]])) for a, m in zip(merged, merged[1:]))


def removed(rows, length):
    """Brute force: every string of every text."""
    texts = {key: (text or "").encode() for key, text in rows}
    seen = Counter(t[i:i + length] for t in texts.values() for i in range(len(t) - length + 1))
    out = {}
    for key, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out[key] = (len(text), sum(gone), bytes(gone).count(b"\0\1") + (gone[:1] == b"\1"), hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_passages_match_all_strings(spark):
    rng = random.Random(8)
    passages = ["".join(rng.choice("abcdé") for _ in range(300)) for _ in range(5)]

    def piece():
        start = rng.randrange(250)
        return rng.choice(passages)[start:start + rng.randrange(10, 150)] if rng.random() < 0.5 \
            else "".join(rng.choice("abcdé") for _ in range(rng.randrange(40)))

    rows = [(key, "".join(piece() for _ in range(rng.randrange(9)))) for key in range(80)]
    rows += [(100, "a" * 500), (101, None), (102, ""), (103, "ab" * 90), (104, rows[3][1]), (105, rows[3][1])]
    found = suffix_dedup.remove_repeats(frame(spark, rows), 40).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == removed(rows, 40)
    assert suffix_dedup.remove_repeats(frame(spark, []), 40).count() == 0


def test_rows_with_one_doc_id_are_texts_of_their_own(spark):
    rng = random.Random(12)
    alone, shared = ("".join(rng.choice("abcdefgh") for _ in range(n)) for n in (300, 100))
    rows = [(1, alone), (1, f"x{shared}y"), (None, f"{shared} and more"), (None, "short"), (2, shared), (2, shared)]
    found = suffix_dedup.remove_repeats(frame(spark, rows), 40).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in found) == \
        [(0, 5, 0), (0, 109, 100), (1, 102, 100), (1, 300, 0), (2, 100, 100), (2, 100, 100)]


def test_crowded_half_strings_are_not_merged(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWD", 20)
    rng = random.Random(9)

    def noise(most):
        return "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(most)))

    # Made-up passages shorter than, as long as, and longer than the least length, each time in other surroundings.
    passages = ["".join(rng.choice("ijklmnop") for _ in range(size)) for size in (25, 38, 39, 40, 41, 55, 130)]
    rows = [(key, noise(60) + passages[key % 7] + noise(60)) for key in range(420)]
    rows += [(1000 + key, rows[6][1]) for key in range(30)] + [(2000, "a" * 300), (2001, None)]
    documents = frame(spark, rows)
    texts = documents.selectExpr("doc_id as doc", "0L as version", "text").where("octet_length(text) >= 40")
    held = suffix_dedup.repeated_anchors(suffix_dedup._anchor_rows(texts, 40)).collect()
    merged = Counter(anchor.half for row in held for anchor in row.anchors)
    assert max(merged.values(), default=0) <= 20 and sum(len(row.crowded) for row in held) > 300
    found = suffix_dedup.remove_repeats(documents, 40).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == removed(rows, 40)


def test_lines_repeated_within_a_text_go_on_once(spark, monkeypatch):
    rng = random.Random(14)

    def noise(most):
        return "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(most)))

    # Made-up lines, repeated side by side or with other text in between.
    line, long_line = "ijklmnop\n", "".join(rng.choice("ijklmnop") for _ in range(90))
    rows = [(key, noise(60) + line * rng.randrange(5, 90) + noise(60)) for key in range(60)]
    rows += [(100 + key, "".join(long_line + noise(50) for _ in range(8))) for key in range(30)]
    rows += [(200, "xyz" * 100), (201, "q" * 39), (202, "r" * 41), (203, None)]
    documents = frame(spark, rows)
    texts = documents.selectExpr("doc_id as doc", "0L as version", "text").where("octet_length(text) >= 40")
    per_text = suffix_dedup._anchor_rows(texts, 40).where("half IS NOT NULL").groupBy("doc", "half").count()
    assert per_text.where("doc < 100").agg(F.max("count")).first()[0] <= 4
    for crowd in (20, 1_000):
        monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
        found = suffix_dedup.remove_repeats(documents, 40).collect()
        assert {r.doc_id: tuple(r)[1:] for r in found} == removed(rows, 40)


def test_state_is_read_back_once_and_stored(spark, tmp_path):
    landed = spark.createDataFrame([("aa", 1, 3, "x"), ("aa", 2, 5, "y"), ("bb", 3, 1, "x")],
                                   "digest string, doc_id long, n_chars long, locator string")
    landed.write.parquet(f"{tmp_path}/landed/one")
    state = exact_dedup.update_state(spark, f"{tmp_path}/landed", f"{tmp_path}/checkpoint")
    assert sorted(tuple(r) for r in state.collect()) == [("aa", 2, "y", 2), ("bb", 3, "x", 1)]
    assert state.inputFiles()
