"""Personal data spans against plain patterns read by Python.

All names, numbers and addresses here are made up for the tests.
"""

import random
import re

import pytest

from docsentinel.llm.personal_data import BASE_KINDS, find_personal_data


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def only_digits(s):
    return re.sub("[^0-9]", "", s)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(only_digits(v)) <= 19 and luhn(only_digits(v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(only_digits(v)) <= 15),
}


def plain_spans(text):
    return [(kind, m.start(), m.end()) for kind, (pattern, valid) in PLAIN.items()
            for m in re.finditer(pattern, text or "") if valid(m[0])]


def test_base_kinds_agree_with_the_plain_patterns(spark):
    rng = random.Random(3)
    pieces = ["a.b@c.de", "x@y", "@", ".", "%", "é", "𝄞", " ", "-", "+", "1.2.3.4", "256", ".0007", "4111 1111 1111 1111",
              "4111111111111111", "+1 (555) 010-0199", "9", "42", "_", "mail", "\n", "(", ")", "c-d.e.f"]
    rows = [(i, "".join(rng.choice(pieces) for _ in range(rng.randrange(25)))) for i in range(1500)]
    rows += [(-1, None), (-2, ""), (-3, "no data"), (0, rows[0][1])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string")
    got = sorted((r.doc_id, [(s.kind, s.start, s.end) for s in r.spans])
                 for r in find_personal_data(df, kinds=BASE_KINDS).collect())
    assert got == sorted((i, plain_spans(t)) for i, t in rows)


@pytest.mark.parametrize("text, kinds", [
    ("Konto GB82WEST12345698765432.", ["iban"]),
    ("GB82 WEST 1234 5698 7654 32", ["iban"]),
    ("GB82WEST12345698765433", []),
    ("my SSN: 219-09-9999", ["ssn"]),
    ("part 219-09-9999", []),
])
def test_checksums_and_context_decide(spark, text, kinds):
    row = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [s.kind for s in row.spans if s.kind in ("iban", "ssn")] == kinds


def test_context_raises_the_score(spark):
    df = spark.createDataFrame([(1, "call +1 555 010 0199"), (2, "x +1 555 010 0199")], "doc_id long, text string")
    near, alone = [r.spans[0].score for r in find_personal_data(df).orderBy("doc_id").collect()]
    assert near > alone


def test_long_runs_are_read_in_linear_time(spark):
    text = "a" * 300_000 + " " + "1" * 300_000 + " a@" + "b." * 100_000 + "c 8" + " 8" * 100_000
    row = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [s.kind for s in row.spans] == ["email"]


@pytest.mark.parametrize("n", [127, 128, 129, 20_000])
def test_many_spans_in_one_text(spark, n):
    text = "".join(f"𝄞é user{i}@mail.example.com 10.0.{i % 300}.1," for i in range(n))
    row = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), kinds=BASE_KINDS).first()
    assert [(s.kind, s.start, s.end) for s in row.spans] == plain_spans(text)


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
