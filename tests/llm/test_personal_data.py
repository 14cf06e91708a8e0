"""Identifiers against Python's own matching; all addresses, cards and numbers are made up."""

from __future__ import annotations

import hashlib
import random
import re
import time

from orderflow.llm.personal_data import KINDS, find_personal_data

FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        odd = [int(d) for d in digits[::-1]]
        total = sum(odd[::2]) + sum(2 * d - 9 * (d > 4) for d in odd[1::2])
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _spans(text):
    return [f"{k}:{m.start()}:{m.end()}" for k in KINDS for m in re.finditer(FORMS[k], text or "") if _valid(k, m[0])]


def test_forms_match_plain_regular_expressions(spark):
    rng = random.Random(8)
    pieces = ["a.b@c-d.example", "a@b", "@", "x_y@z.example.", "é", "1.2.3.4", "256.1.1.1", "01.2.003.4.5", "4111 1111 1111 1111",
              "4111111111111111", "4111-1111-1111-1112", "0", "00", " ", "-", " - ", "+1 (017) 555-7713", "+49", "+", ".", "😀",
              "%", "\n", "12345678901234567890", "+1234567890123456", "_", "(", "b.example@c.example.org"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 12))) for _ in range(4000)] + ["", None, "9" * 50000, "a." * 50000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, email string")
    for r in find_personal_data(docs.repartition(4)).collect():
        spans = _spans(texts[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest(), (texts[r["doc_id"]], spans, r["spans"])
        assert [r[f"n_{k}"] for k in KINDS] == [sum(s.startswith(k) for s in spans) for k in KINDS]
        assert set(spans) <= set(r["spans"].split(",")) or not spans


def test_trusted_labels_find_more(spark):
    texts = [f"My phone: +1 555 010 00{i:02}, room: {i}1" for i in range(20)] + ["phone: 555-0199. room: 12", "Phone:5550142x"]
    got = {r["doc_id"]: r["spans"] for r in find_personal_data(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got[0] == "phone:10:25" and got[20] == "phone:7:15" and got[21] == "phone:6:14"


def test_words_around_known_numbers_find_others(spark):
    rng = random.Random(4)
    filler = lambda: " ".join(rng.choices(["sun", "moon", "tree", "river", "cloud"], k=6))
    texts = [f"{filler()} please call me on +1 555 010 00{i:02} {filler()} order {10**6 + i} {filler()}" for i in range(20)]
    texts += ["Just call me on 555 0142 or so", "order 1000099 is late", "nobody saw 5550142 there"]
    got = {r["doc_id"]: r["spans"] for r in find_personal_data(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[i] for i in (20, 21, 22)] == ["phone:16:24", "", ""]
    assert all(got[i].count("phone") == 1 for i in range(20))


def test_time_is_in_proportion_to_the_addresses_of_a_text(spark):
    def seconds(n):
        docs = spark.createDataFrame([(1, " ".join(f"a{i}@b.example" for i in range(n)))], "doc_id long, text string")
        start = time.monotonic()
        assert find_personal_data(docs).first()["n_email"] == n
        return time.monotonic() - start

    seconds(100)
    assert seconds(40_000) < 3 * seconds(20_000) + 5


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
