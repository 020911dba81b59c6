"""Personal data in texts. All names, addresses and numbers here are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from candela.llm.personal import SURE, find_personal_data, learn_spans, matches, running_sums

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_sure_spans(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = [int(d) for d in re.findall("[0-9]", m[0])]
            odd = sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".") if kind == "ip"),
                    "card": 12 <= len(digits) <= 19 and (odd + sum(digits[::-2])) % 10 == 0,
                    "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((m.start(), SURE.index(kind), kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def found(table, texts):
    docs = table([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, spans string")
    return {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(docs, learn_spans(docs)).collect()}


def test_sure_spans_equal_plain_expressions(table):
    random.seed(3)
    parts = ["a@b.c", "@", ".", "%d", "-", " ", "+1", "4111 1111 1111 1111", "1.2.3.4", "999.1.1.1", "(", ") ", "ü", "😀", "12",
             "345678", "+49 (30) 1234567", "x@y", "\n", "007.08.9.255"]
    texts = ["".join(random.choices(parts, k=random.randrange(12))) for _ in range(600)] + [None, ""]
    for i, spans in found(table, texts).items():
        assert [s for s in spans if s[0] in SURE] == plain_sure_spans(texts[i]), texts[i]


def test_very_long_texts(table):
    texts = ["a" * 300_000, "x@" + "a." * 50_000 + "b", "1" * 200_000, "10.0.0.1 " * 5_000, "+1" * 20_000, "1-" * 100_000]
    spans = found(table, texts)
    assert [len([s for s in spans[i] if s[0] in SURE]) for i in range(6)] == [0, 1, 0, 5_000, 0, 0]
    assert spans[3][-1] == ("ip", 4_999 * 9, 4_999 * 9 + 8)


def test_doubtful_spans_are_judged_by_weak_signs(table):
    random.seed(4)
    sure = [f"Write to user{i}@mail.example or call +1 (212) 555-{1000 + i}." for i in range(40)]
    texts, truth = list(sure), {}
    for i in range(120):
        number = "".join(random.choices("23456789", k=10))
        truth[len(texts)] = i % 2 == 0
        texts.append(f"Please call James at ({number[:3]}) {number[3:6]}-{number[6:]}." if i % 2 == 0 else
                     f"See page 7 of version {number}17, as built.")
    spans = found(table, texts)
    held = [bool([s for s in spans[i] if s[0] not in SURE]) == personal for i, personal in truth.items()]
    assert sum(held) / len(held) >= 0.95


@pytest.mark.parametrize("n", [0, 1, 64, 65, 1000])
def test_running_sums(spark, n):
    row = spark.range(1).select(running_sums(F.transform(F.expr(f"slice(sequence(0, {n}), 2, {n})"), lambda x: x % 7)).alias("s")).first()
    expected = [sum(x % 7 for x in range(1, i + 1)) for i in range(1, n + 1)]
    assert row.s == expected


def test_matches_bring_their_neighbours(spark):
    row = spark.createDataFrame([("ab12cd3",)], "t string").select(matches(F.col("t"), "[0-9]+").alias("m")).first()
    assert [tuple(m) for m in row.m] == [(2, 4, "12", "ab", "cd"), (6, 7, "3", "cd", "")]


def test_no_texts_no_spans(table):
    docs = table([], "doc_id long, text string")
    assert find_personal_data(docs, learn_spans(docs)).isEmpty()
