"""Personal data against a direct search, on made-up texts: no address or number is real."""

import random
import re
import time

from pyspark.sql import functions as F

from feedworks.llm import personal_data


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 if d > 4 else 2 * d
    return total % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
}


def direct(text):
    return {(kind, m.start(), m.end()) for kind, (pattern, good) in BASE.items() for m in re.finditer(pattern, text) if good(m[0])}


def test_base_kinds_equal_a_direct_search(spark):
    rng = random.Random(11)
    pieces = ["ann@mail.example", "a.b@c-d.e.f", "@", ".", "+", "-", " ", "\n", "7", "10.0.0.7", "999.1.2.3", "4111 1111 1111 1111", "4111-1111-1111-1112",
              "+44 20 7946 0958", "+1 (555) 010-0199", "é", "😀", "word ", "call ", "card: ", "x@y", "0", "12"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 60))) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = {r.i: r for r in personal_data.find_personal_data(docs).join(personal_data.redact(docs).withColumnRenamed("text", "clean"), "i").collect()}
    for i, text in enumerate(texts):
        assert {(s.kind, s.start, s.end) for s in found[i].spans if s.kind in BASE} == direct(text), text
        # Redaction replaces what the spans cover, and nothing else.
        parts, at = [], 0
        for s in found[i].spans:
            parts += [text[at:s.start], f"<{s.kind.upper()}>"] if s.start >= at else []
            at = max(at, s.end)
        assert found[i].clean == "".join(parts) + text[at:]


def test_a_text_with_very_many_addresses(spark):
    n = 50_000
    texts = ["".join(f"write to user{i}@mail.example.org or 10.0.{i % 256}.7{end}" for i in range(n)) for end in ("\n", " ")]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").cache()
    docs.count()
    started = time.monotonic()
    assert [r[0] for r in personal_data.find_personal_data(docs).select(F.size("spans")).collect()] == [2 * n] * 2
    clean = personal_data.redact(docs).collect()
    assert [r.text for r in clean] == [f"write to <EMAIL> or <IP>{end}" * n for end in ("\n", " ")]
    assert time.monotonic() - started < 60  # it takes about a third of that
