"""Secrets, personal data, quality rules and toxicity on small texts made up for the tests."""

import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.llm import crf, personal_data, quality, secrets, toxicity

SCHEMA = "doc_id long, text string, score string, spans string, n_words string"


def frame(spark, texts):
    """Rows with further columns whose names clash with those of the results."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)], SCHEMA)


def plain(pattern, text, test=lambda m: True, flags=0):
    return [m.span() for m in re.finditer(pattern, text, flags) if test(m)]


def random_texts(alphabet, n=400, seed=3):
    """Noise from few characters, in which patterns often nearly match (made up for the test)."""
    rng = random.Random(seed)
    return ["".join(rng.choice(alphabet) for _ in range(rng.randrange(60))) for _ in range(n)]


def of_kind(spans, kind):
    return [(s.start, s.end) for s in spans if s.kind == kind]


def test_personal_data_patterns_match_a_plain_search():
    luhn = personal_data.passes_luhn
    bare = lambda m: re.sub("[^0-9]", "", m[0])
    texts = random_texts(["a", "b_", "@", "@x", ".", "c.d", "%", "1", "23", "255", ".7", " ", "-", "+4", "(", "é"])
    for text in texts:
        got = personal_data.find_personal_data(text)
        assert of_kind(got, "email") == plain(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
        assert of_kind(got, "ip") == plain(
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text, lambda m: all(int(p) <= 255 for p in m[0].split("."))
        )
        assert of_kind(got, "card") == plain(
            r"[0-9]([\x20-]?[0-9])+", text, lambda m: 13 <= len(bare(m)) <= 19 and luhn(bare(m))
        )
        assert of_kind(got, "phone") == plain(
            r"\+[0-9][\x20().0-9-]+[0-9]", text, lambda m: 9 <= len(bare(m)) <= 15
        )


def test_checksums_and_context():
    assert personal_data.passes_luhn("4111111111111111") and not personal_data.passes_luhn("4111111111111112")
    assert personal_data.passes_mod97("GB82WEST12345698765432")
    find = personal_data.find_personal_data
    assert [s.kind for s in find("pay to IBAN GB82 WEST 1234 5698 7654 32 today")] == ["iban"]
    # Published sample numbers, before and after other words in capitals.
    for number in ("BE68 5390 0754 7034", "DE89370400440532013000", "NO93 8601 1117 947", "FR14 2004 1010 0505 0001 3M02 606"):
        for after in ("", " BIC GEBABEBB", " EUR 50", " BANK", ".", " A 1"):
            text = f"IBAN: {number}{after}"
            assert [text[s.start : s.end] for s in find(text)] == [number]
    assert find("pay to IBAN GB83 WEST 1234 5698 7654 32 today") == []
    assert [s.kind for s in find("social security number 123-45-6789")] == ["ssn"]
    assert find("part 123-45-6789 of the order") == []
    assert find(None) == find("") == []
    assert len(find("1" * 5000 + "." + "2" * 5000 + ".3.4 " + "a" * 200_000 + "@b.c")) == 1


def test_secret_patterns_match_a_plain_search():
    assign = r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    texts = random_texts(["token", "API_key", "Secret", "=", ": ", "'", "ab12", "9f", "AKIA", "AKIAAB", "XY01", " ", "ſecret"])
    for text in texts:
        got = secrets.find_secrets(text)
        assert of_kind(got, "assign") == plain(assign, text, lambda m: len(m[2]) >= 6, re.I | re.A)
        assert of_kind(got, "access") == plain("AKIA[A-Z0-9]+", text, lambda m: len(m[0]) >= 20)
        assert of_kind(got, "hex") == plain("[0-9a-f]+", text, lambda m: len(m[0]) >= 24)


def test_tagger_finds_secrets_without_a_pattern():
    rng = random.Random(1)
    token = lambda: "".join(rng.choice("0123456789abcdefghXYZ") for _ in range(32))
    tagger = secrets.fit_tagger([f'the words token = "{token()}" of a text' for _ in range(60)])
    text = "in the settings Bearer q8fK2mQ9xZr4Lw7Tn3Vb6Yc1P is used"
    assert secrets.find_secrets(text, tagger) == [secrets.Span("tagged", 23, 48)]
    assert secrets.find_secrets("plain words about chapter-0012-section only", tagger) == []


def test_tagger_finds_random_tokens_of_usual_formats():
    """Keys drawn at random from all letters and digits, made up for the test, and names that are none."""
    rng = random.Random(5)
    token = lambda n: "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(n))
    tagger = secrets.fit_tagger([f'the words token = "{token(32)}" of a text' for _ in range(100)])
    for start, n in (("", 40), ("ghp_", 36), ("AIza", 35), ("sk_live_", 24)):
        texts = [f"Bearer {start}{token(n)} is used" for _ in range(200)]
        assert sum(bool(secrets.find_secrets(t, tagger)) for t in texts) >= 190
    for name in ("chapter-0012-section", "annual_report_2024_final", "release-candidate-17"):
        assert secrets.find_secrets(f"see {name} for more", tagger) == []


def test_scans_keep_every_row(spark):
    texts = [None, "", "a@b.cd", "a@b.cd", "token = abcdef12"]
    found = personal_data.scan_personal_data(frame(spark, texts)).orderBy("doc_id").collect()
    assert [len(r["spans"]) for r in found] == [0, 0, 1, 1, 0]
    found = secrets.scan_secrets(frame(spark, texts), secrets.learn(frame(spark, texts))).orderBy("doc_id").collect()
    assert [len(r["spans"]) for r in found] == [0, 0, 0, 0, 1]
    assert personal_data.scan_personal_data(frame(spark, texts).limit(0)).count() == 0


def brute_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = text.split("\n")
    repeated = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)


def test_quality_statistics_and_verdicts(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join(rng.choice(["one", "two", "thrée", "four,", "five."]) + str(rng.randrange(90)) for _ in range(n))
    good, bad = [prose(120) for _ in range(60)], [prose(120).upper().replace(" ", "!! ") for _ in range(30)]
    texts = [None, "", " \n \n", "a b a b a b", "x\nx\n \n \nx &", *good, *bad, good[0], prose(20)]
    labels = [(i, int(i < 65)) for i in range(5, 95) if i % 3] + [(5, 1), (6, None), (None, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    rows = quality.judge_quality(frame(spark, texts), labels).orderBy("doc_id").collect()
    for r, text in zip(rows, texts, strict=True):
        assert tuple(r)[1:6] == brute_statistics(text)
    assert [r["kept"] for r in rows] == [False] * 5 + [True] * 60 + [False] * 30 + [True, False]
    rows = quality.judge_quality(frame(spark, texts), labels.limit(0)).orderBy("doc_id").collect()
    assert sum(r["kept"] for r in rows) == 91
    assert quality.judge_quality(frame(spark, texts).limit(0), labels).count() == 0


def test_field_agrees_with_all_paths():
    """Marginals and best paths of short chains against every possible labelling."""
    import itertools

    rng = np.random.default_rng(4)
    field = crf.LinearChain({}, rng.normal(size=(3, 3)))
    chains = [rng.normal(size=(n, 3)) for n in (1, 2, 4)]
    for chain, got, best in zip(chains, field.marginals(chains), field.decode(chains), strict=True):
        paths = list(itertools.product(range(3), repeat=len(chain)))
        worth = np.array([
            sum(chain[i, y] for i, y in enumerate(p)) + sum(field.steps[a, b] for a, b in zip((0, *p), (*p, 0), strict=True))
            for p in paths
        ])
        share = np.exp(worth) / np.exp(worth).sum()
        for i in range(len(chain)):
            for y in range(3):
                assert got[i, y] == pytest.approx(sum(s for s, p in zip(share, paths, strict=True) if p[i] == y))
        assert tuple(best) == paths[int(worth.argmax())]


def test_toxicity_on_texts_not_learned_from(spark):
    """Harmless syllables, with words declared toxic for the test."""
    rng = random.Random(6)
    toxic = ["blorgish", "snarkoth", "vexolump"]

    def text(bad):
        words = ["".join(rng.choice(["ka", "lo", "mi", "re", "su"]) for _ in range(3)) for _ in range(60)]
        for w in rng.sample(toxic, 2) if bad else []:
            words[rng.randrange(60)] = w
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)] + [(900, None, 0), (901, "x", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    tagger = toxicity.learn(labelled, labelled)
    texts = [text(i % 2 == 0) for i in range(100)] + [None, "", "BLORGISH kalomi", "İ snarkoth"]
    got = toxicity.score_toxicity(frame(spark, texts), tagger).orderBy("doc_id").collect()
    assert [r["score"] >= 0.5 for r in got] == [i % 2 == 0 for i in range(100)] + [False, False, True, True]
    assert [(s["start"], s["end"]) for s in got[102]["spans"]] == [(0, 8)]
    nobody = toxicity.learn(labelled, labelled.where("toxic = 0"))
    assert nobody.score("blorgish")[0] < 0.5
    assert toxicity.score_toxicity(frame(spark, texts).where(F.lit(False)), tagger).count() == 0
