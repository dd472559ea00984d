"""All addresses, numbers and credentials here are made up for the tests."""
import itertools
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from disclosure_signals.llm import personal_data, secrets, tiling, toxicity
from disclosure_signals.llm.words import NOT_ALPHANUMERIC, split_words, text_bytes

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_formats_equal_plain_patterns():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice("a@.1_ é25") for _ in range(rng.randrange(30)))
        found = personal_data.find_formats(text)
        assert [(a, b) for a, k, b in found if k == 0] == [m.span() for m in EMAIL.finditer(text)]
        assert [(a, b) for a, k, b in found if k == 1] == \
            [m.span() for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]


def test_card_and_phone_formats_equal_plain_patterns():
    def luhn(digits):
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return sum(sum(divmod(d, 10)) for d in doubled) % 10 == 0

    card, phone = re.compile(r"[0-9]([\x20-]?[0-9])+"), re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
    rng, hits = random.Random(3), [0, 0]
    for _ in range(30_000):
        text = "".join(rng.choice(("0", "4", "17", "925", "6011", " ", "-", "+", "(", ".", "a", "\u0663")) for _ in range(rng.randrange(16)))
        digits = re.compile("[0-9]")
        expected = [[m.span() for m in card.finditer(text)
                     if 12 <= len(digits.findall(m[0])) <= 19 and luhn(digits.findall(m[0]))],
                    [m.span() for m in phone.finditer(text) if 9 <= len(digits.findall(m[0])) <= 15]]
        found = personal_data.find_formats(text)
        assert [[(a, b) for a, k, b in found if k == kind] for kind in (2, 3)] == expected, text
        hits = [n + len(e) for n, e in zip(hits, expected)]
    assert min(hits) > 100


def test_context_patterns_find_new_identifiers(spark):
    rows = [(k, f"filler words member id 4111 1111 1111 111{1} and" if k == 0 else f"text number {k} member mail u{k}@example.org end")
            for k in range(6)]
    rows += [(10, "nobody knows member mail u-77-x7 here"), (11, "plain text 12345 of no interest"), (12, None), (13, "")]
    found = {r.doc_id: r for r in personal_data.report(personal_data.find_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string"))).collect()}
    assert found[0].n_card == 1 and found[1].n_email == 1
    assert found[10].spans == "context:25:32"
    assert found[11].spans == found[12].spans == found[13].spans == ""


def test_secret_tagger_generalises(spark):
    rng = random.Random(2)
    def key(signs, n): return "".join(rng.choice(signs) for _ in range(n))
    rows = [(k, f"the service {key('abcdxyz', 5)} needs token = \"{key('0123456789abcdef', 32)}\" to start the next run of jobs")
            for k in range(60)]
    rows += [(100 + k, " ".join(key("abcdehinorst", rng.randrange(2, 9)) for _ in range(40))) for k in range(60)]
    rows += [(300, None), (301, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in secrets.report(secrets.find_secrets(documents, secrets.fit(documents))).collect()}
    assert all(found[k].n_assign == 1 and found[k].n_hex == 1 for k in range(60))
    assert all(found[k].spans == "" for k in [*range(100, 160), 300, 301])


def test_secrets_without_a_known_format(spark):
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz"

    def key(signs, n): return "".join(rng.choice(signs) for _ in range(n))
    def prose(n): return " ".join(key(letters, rng.randrange(2, 11)) for _ in range(n))
    # Made-up texts: the training part holds no credential but hexadecimal tokens.
    rows = [(k, f'{prose(30)} token = "{key("0123456789abcdef", 40)}" {prose(20)}') for k in range(300)]
    rows += [(1000 + k, f"{prose(40)} {key(letters, 5)}.{k}@mail{k % 9}.example.com {prose(9)}") for k in range(300)]
    field = secrets.fit(spark.createDataFrame(rows, "doc_id long, text string"))
    mixed = letters + letters.upper() + "0123456789"
    planted = [lambda: f"the passphrase is {key(mixed + '!#%&', 16)} for now", lambda: f"use ghp_{key(mixed, 36)} to push",
               lambda: f"AUTH={key(mixed, 24)} in the settings", lambda: f"key {key('0123456789ABCDEF', 32)} expires"]
    clean = ["see https://www.example.com/news/2026/07/04/index.html for more", "at 2026-07-04T12:30:00Z the run ended",
             "version 12.4.1-rc2 of internationalization", "call +49 30 1234567 or write to Anna.Smith@example.org",
             "the COVID-19 figures of McDonald's in New-York", "invoice 2026/000123 over 1,234,567.89 EUR"]
    texts = [(100 * n + k, f"{prose(20)} {plant()} {prose(20)}") for n, plant in enumerate(planted) for k in range(40)]
    texts += [(1000 + k, f"{prose(20)} {text} {prose(20)}") for k, text in enumerate(clean * 20)]
    found = secrets.find_secrets(spark.createDataFrame(texts, "doc_id long, text string"), field).collect()
    hit = [sum(any(s.kind == 3 for s in r.spans) for r in found if r.doc_id // 100 == n) for n in range(4)]
    wrong = [sum(bool(r.spans) for r in found if r.doc_id >= 1000 and (r.doc_id - 1000) % len(clean) == n) for n in range(len(clean))]
    assert min(hit) >= 34 and sum(wrong) <= 3, (hit, wrong)


def test_secret_formats_equal_plain_patterns():
    plain = (re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII),
             re.compile("AKIA[A-Z0-9]+"), re.compile("[0-9a-f]+"))
    rng = random.Random(8)
    pieces = ["Token", "apikey", "API_KEY", "secret", " ", ":", "=", '"', "'", "AKIA", "AKIAQ7Z", "ZX81", "0a1b2c3d", "ff", "/+", "\u0130", "\u017f", "é", "\n"]
    for _ in range(5000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(25)))
        expected = [(m.start(), 0, m.end()) for m in plain[0].finditer(text) if len(m[2]) >= 12]
        expected += [(m.start(), k, m.end()) for k, least in ((1, 18), (2, 16)) for m in plain[k].finditer(text) if len(m[0]) >= least]
        assert secrets.find_formats(text) == sorted(expected), text


def test_viterbi_equals_all_tag_paths():
    rng = np.random.default_rng(7)
    for _ in range(40):
        local, moves = rng.normal(0, 2, (5, 3)), rng.normal(0, 1, (3, 3))

        def worth(path):
            full = (secrets.OUTSIDE, *path, secrets.OUTSIDE)
            return sum(local[range(5), path]) + sum(moves[a, b] for a, b in zip(full, full[1:]))
        assert tuple(secrets.viterbi(local, moves)) == max(itertools.product(range(3), repeat=5), key=worth)


def test_long_chains_of_patterns_are_followed_to_their_end(spark):
    edges = [("p0", f"seed{k}", True) for k in range(3)] + [("p0", f"new0-{k}", False) for k in range(2)]
    for n in range(1, 7):
        edges += [(f"p{n}", "seed0", True)] + [(f"p{n}", f"new{m}-{k}", False) for m in (n - 1, n) for k in range(2)]
    edges += [("other", "seed0", True), ("other", "x1", False)]
    found = personal_data.learn_patterns(spark.createDataFrame(edges, "pattern string, instance string, seed boolean"))
    assert sorted(r.pattern for r in found.collect()) == [f"p{n}" for n in range(7)]


def test_every_format_has_its_share_of_the_training_texts(spark):
    rows = [(k, f"run {k:032x} ends") for k in range(300)] + [(1000 + k, f"key AKIAQ{k:06d}ZXCVBNMQW ends") for k in range(300)]
    rows += [(2000 + k, f"Password: 'Xy+{k:012d}Z' ends") for k in range(12)] + [(3000 + k, "nothing") for k in range(90)]
    rows += [(4000, None)]
    chosen = [r.doc_id // 1000 for r in secrets.training_ids(spark.createDataFrame(rows, "doc_id long, text string"), 30).collect()]
    assert [chosen.count(k) for k in range(3)] == [10, 10, 10] and len(chosen) == 60


def test_training_windows_come_from_whole_texts():
    text = " ".join(f"w{k}" for k in range(600))
    features, tags = secrets._windows(pa.array([text, "only three words", None, ""]))
    data, offsets = text_bytes(pa.array([text]))
    places = secrets.token_features(data, offsets, split_words(data, offsets))[::secrets.WINDOW, 3].tolist()
    taken = [places.index(window[0, 3]) for window in features[:-1]]
    assert len(set(taken)) == secrets.QUIET_WINDOWS and max(taken) >= secrets.QUIET_WINDOWS
    assert (features[-1, :3] < secrets.PADDING).all() and (features[-1, 3:] == secrets.PADDING).all()
    assert not tags.any()


def test_viterbi_with_fixed_outside_tokens_equals_full_search():
    rng = np.random.default_rng(4)
    for _ in range(50):
        slots = rng.normal(0, 2, (5 << secrets.SLOT_BITS, 3)) if _ == 0 else slots
        field = secrets.Field(slots, rng.normal(0, 0.5, (3, 3)))
        features = rng.integers(0, 5 << secrets.SLOT_BITS, (30, 5))
        full = secrets.viterbi(field.slots[features].sum(axis=1), field.moves)
        assert (secrets.decode(features, np.array([0]), field) == full).all()


def hashes(text):
    return split_words(*text_bytes(pa.array([text])), apart=NOT_ALPHANUMERIC).hashes


def test_tiles_catch_reordered_passages():
    test = "a b c d e f g h i j k l"
    assert tiling.covered_words(hashes("x g h i j k l y a b c d e f z"), hashes(test), 5) == 12
    assert tiling.covered_words(hashes("a b c d x e f g h y i j k l"), hashes(test), 5) == 0
    assert tiling.covered_words(hashes("q q q q q q q"), hashes("q q q q q q q q q q q q"), 5) == 7


def plain_tiles(text, test, least):
    """Words of ``test`` under the longest free common runs, marked one by one."""
    free_text, free_test = [True] * len(text), [True] * len(test)
    while True:
        best = (least - 1, 0, 0)
        for j in range(len(test)):
            for i in range(len(text)):
                size = 0
                while (i + size < len(text) and j + size < len(test) and text[i + size] == test[j + size]
                       and free_text[i + size] and free_test[j + size]):
                    size += 1
                best = max(best, (size, -j, -i))
        size, j, i = best[0], -best[1], -best[2]
        if size < least:
            return free_test.count(False)
        free_text[i:i + size] = free_test[j:j + size] = [False] * size


def test_tiles_equal_a_plain_search():
    rng = np.random.default_rng(4)
    for _ in range(150):
        letters = rng.integers(2, 5)
        text, test = ("".join(rng.choice(list("abcde")[:letters], rng.integers(0, 40))) for _ in range(2))
        got = tiling.covered_words(hashes(" ".join(text)), hashes(" ".join(test)), 3)
        assert got == plain_tiles(text, test, 3), (text, test)
    assert tiling.covered_words(hashes("q " * 100_000), hashes("q " * 100_001), 5) == 100_000


def test_leaks(spark):
    item = "the first of many questions is, which river runs through the old town?"
    documents = spark.createDataFrame([(1, "Intro. THE first of many questions is which river runs through the old town"),
                                       (2, "which river runs through the old bridge"), (3, None), (4, "")],
                                      "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "the old town")], "item_id long, text string")
    assert sorted(map(tuple, tiling.find_leaks(documents, benchmark).collect())) == \
        [(1, 7, 13, 13), (1, 9, 3, 3)]
    assert tiling.find_leaks(documents, benchmark.limit(0)).count() == 0
    assert tiling.find_leaks(documents.limit(0), benchmark).count() == 0


def test_leaks_in_scripts_without_spaces(spark):
    documents = spark.createDataFrame([(1, "前文。哪条河流 穿过这座古老的城市？后文"), (2, "哪条山路通向这里"), (3, "x𠀀𠀁y é")],
                                      "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "哪条河流穿过这座古老的城市?")], "item_id long, text string")
    assert [tuple(r) for r in tiling.find_leaks(documents, benchmark).collect()] == [(1, 7, 13, 13)]
    assert np.diff(tiling.text_words(pa.array(["x𠀀𠀁y é", "ไทย", None, "ab, c"])).offsets).tolist() == [5, 3, 0, 2]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(6)
    rude = ["grumblewort", "snotfiddle", "blatherbag"]
    rows, labels = [], []
    for k in range(400):
        words = ["".join(rng.choice("aehinorst") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(5, 60))]
        if k % 4 == 0:
            words[1:1] = rng.sample(rude, 2)
        rows.append((k, " ".join(words)))
        labels.append((k, int(k % 4 == 0)))
    rows += [(900, None), (901, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit(documents, spark.createDataFrame(labels[:300] + [(5, None)], "doc_id long, toxic int"))
    found = dict(tuple(r) for r in documents.select("doc_id", toxicity.score(documents["text"], model)).collect())
    assert all((found[k] >= 0.5) == bool(y) for k, y in labels[300:])
    assert found[900] == found[901] < 0.5


def test_toxicity_training_holds_few_bytes_per_feature():
    rng = np.random.default_rng(3)
    letters = [np.frombuffer(b, np.uint8) for b in (b"abcdefgh", b"stuvwxyz")]
    toxic = np.arange(400) % 2
    texts = pa.array([rng.choice(letters[y], 15_000).tobytes().decode() for y in toxic])
    tracemalloc.start()
    try:
        model = toxicity.train(texts, toxic, steps=2)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.count_nonzero(model.weights) > 100_000
    assert peak < 250_000_000
