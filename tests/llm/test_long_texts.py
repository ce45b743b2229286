"""Scans of very long texts take seconds, and give what the plain patterns give."""

import random
import re
import time

from carbonlens.llm import language, personal_data, secret_scan


def _random_texts(parts, n=400):
    rng = random.Random(11)
    return ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(n)]


def test_long_texts_take_seconds():
    # Made up: prose without spaces, one endless number, many keys and many contacts.
    keys = " ".join(f"{i:032x}" for i in range(50_000))
    texts = ["話" * 1_000_000, "1" * 1_000_000, keys, "a@b " * 100_000, "x=" + "Ab3" * 100_000]
    field = personal_data.RandomField()
    start = time.monotonic()
    for text in texts:
        secret_scan.spans(text)
        personal_data.spans(text if text is not keys else keys[:300_000], field)
    assert time.monotonic() - start < 180


def test_secret_patterns_equal_plain_ones():
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for text in _random_texts(["token", "api_key", "=", ": ", '"', "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "deadbeef00", "é", " ", "Secret"]):
        found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert secret_scan.spans(text)[0] == sorted(found)


def test_personal_patterns_equal_plain_ones():
    digits = lambda t: re.sub("[^0-9]", "", t)
    for text in _random_texts(["1", "255", ".", "12", "+49", " ", "-", "4111", "1111", "(", ")", "a@b.de", "@", "x.y", "é", "300"]):
        found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
        cards = re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
        found += [(m.start(), 2, m.end()) for m in cards if 14 <= len(digits(m[0])) <= 19 and personal_data.luhn(digits(m[0]))]
        found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m[0])) <= 15]
        assert personal_data.spans(text, personal_data.RandomField())[0] == sorted(found)


def test_language_needs_a_letter(spark):
    docs = spark.createDataFrame([("the cat ½", "en"), ("le chat", "fr")], "text string, lang string")
    scorer = language._Scorer(language.fit(docs))
    assert scorer.predict("½ ² ①") == ("und", 0.0)
    assert scorer.predict("½ the")[0] == "en"
