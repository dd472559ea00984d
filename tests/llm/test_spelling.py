import random

from disclosure_signals.llm import spelling
from disclosure_signals.session import scratch_path


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def made_up_words():
    """Words invented for the test: many neighbours of a few letters, and long ones apart in one letter."""
    draw = random.Random(3)
    words = {"".join(draw.choice("abé") for _ in range(draw.choice([1, 2, 5, 5, 6, 7, 9, 12]))) for _ in range(300)}
    long = "".join(draw.choice("abcdefgh") for _ in range(3000))
    return sorted(words | {long, long[:1500] + long[1501:], long[1:], long[:-1], long + "x", "z" + long[1:]})


def test_near_words_and_forms_equal_a_plain_search(spark):
    words = made_up_words()
    counts = {w: random.Random(w).choice([3, 3, 4, 6, 7, 12, 24]) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    assert {(r.word, r.near) for r in spelling.near_words(table).collect()} == {(w, o) for w in words for o in near[w]}

    best = {w: min(near[w], key=lambda o: (-counts[o], o), default=None) for w in words}
    form = {w: b if b is not None and counts[b] >= 2 * counts[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] is not None else word

    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_forms(table).collect()}
    assert got == {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in words}
    assert spelling.spelling_forms(table.limit(0)).count() == 0


def test_search_gathers_no_words_in_the_driver(spark, capsys):
    table = spark.createDataFrame([(w, 3) for w in made_up_words()], "word string, n long")
    table.write.parquet(folder := scratch_path(spark, "made-up-words"))
    spelling.near_words(spark.read.parquet(folder)).explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "Broadcast" not in plan


def test_words_are_letter_runs(spark):
    rows = [("Straße STRASSE straße",), ("ÀÉ-àé ÿþ×÷ abc1def – ‘abc’",), (None,), ("",), ("straße" * 3000 + "ž",)]
    documents = spark.createDataFrame([(t, 1) for (t,) in rows], "text string, n int")
    got = {r.word: r.n for r in spelling.word_counts(documents, least_letters=2, least_count=1).collect()}
    assert got == {"straße": 2, "strasse": 1, "ÀÉ": 1, "àé": 1, "ÿþ×÷": 1, "abc": 2, "def": 1, "straße" * 3000: 1}
    assert {r.word for r in spelling.word_counts(documents, 5, 2).collect()} == {"straße"}
