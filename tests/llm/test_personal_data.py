"""Personal data on made-up people and numbers, against a direct computation."""

import hashlib
import random
import re
from collections import Counter

import pytest

from grantlens.llm.personal_data import (GENERALISE, NEIGHBOURS, REMOVE, find_personal_data, hide_personal_data,
                                          possible_terms)
from grantlens.llm.queries import personal_data_report

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, key long, start int"


def made_up_texts() -> list[str | None]:
    """Made-up notes with addresses, names beside some of them, repeated rows and odd texts."""
    draw = random.Random(5)
    common = [f"w{i}é" for i in range(30)]
    people = [(f"Name{i}", f"n{i}@mail.example") for i in range(12)]
    texts: list[str | None] = [None, "", " \n", "x" * 3000 + " a@b.example Solo", "a@b.example", "Solo again"]
    for i in range(150):
        words = draw.choices(common, k=draw.randint(3, 25))
        name, address = people[min(int(draw.expovariate(0.3)), 11)]
        if i % 2:
            words[draw.randrange(len(words)):0] = [name, address] if i % 3 else [f"<{address}>,", name.upper()]
        if i % 10 == 0:
            words.append(name)
        texts.append(draw.choice(" \n").join(words))
    return texts + texts[-3:]


def direct(texts: list[str | None]) -> list[list[tuple[str, int, int]]]:
    values, together, holding = [], Counter(), Counter()
    for text in texts:
        text = text or ""
        found = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", text)]
        values.append(found)
        words = [m.span() for m in WORD.finditer(text)]
        pairs = set()
        for a, b in found:
            near = [w for w in words if w[1] < a][-NEIGHBOURS:]
            near += [w for w in words if w[0] > b][:NEIGHBOURS]
            pairs |= {(text[a:b].lower(), text[x:y].lower()) for x, y in near
                      if not any(x < d and c < y for c, d in found)}
        together.update(pairs)
        holding.update({text[x:y].lower() for x, y in words})
    share: dict[str, float] = {}
    for (_, term), n in together.items():
        share[term] = max(share.get(term, 0), n / (holding[term] + 1))
    spans = []
    for text, found in zip(texts, values, strict=True):
        marks = [(m.start(), m.end(), share.get(m[0].lower(), 0)) for m in WORD.finditer(text or "")]
        spans.append([("email", a, b) for a, b in found] + sorted(
            ("remove" if s >= REMOVE else "general", a, b) for a, b, s in marks if s > GENERALISE))
    return spans


@pytest.fixture(scope="module")
def notes(spark):
    return spark.createDataFrame([(i, t, 7, 7) for i, t in enumerate(made_up_texts())], SCHEMA)


def test_terms_match_a_direct_computation(spark, notes):
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(spark, notes).collect()}
    expected = direct(made_up_texts())
    assert got == dict(enumerate(expected))
    kinds = Counter(kind for spans in expected for kind, _, _ in spans)
    assert kinds["general"] and kinds["remove"]


def test_a_name_is_hidden_away_from_its_address_too(spark):
    rows = [(i, f"ask Zorblax at zo@example.org on day{i}", 0, 0) for i in range(9)] + [
        (20, "Here Zorblax spoke of rain", 0, 0), (None, "mail zo@example.org", 0, 0), (21, None, 0, 0),
        (22, "mail zo@example.org now", 0, 0), (22, "no address here", 0, 0)]
    hidden = hide_personal_data(spark, spark.createDataFrame(rows, SCHEMA))
    assert hidden.columns == ["doc_id", "text", "key", "start"]
    texts = [(r.doc_id, r.text) for r in hidden.collect()]
    assert len(texts) == len(rows)
    assert (20, "Here  spoke of rain") in texts and (21, None) in texts
    assert not any("zo@example.org" in (t or "") for _, t in texts)
    assert (22, "no address here") in texts


def test_report_lists_and_hashes_the_values(spark, scratch):
    text = "é +49 30 1234567 then 4111-1111-1111-1111 and 10.0.0.1 or me@a.example"
    spark.createDataFrame([(1, text, 0, 0), (2, None, 0, 0)], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in personal_data_report(spark, scratch).collect()}
    places = [("email", "me@a.example"), ("ip", "10.0.0.1"), ("card", "4111-1111-1111-1111"), ("phone", "+49 30 1234567")]
    listed = ",".join(f"{k}:{text.index(v)}:{text.index(v) + len(v)}" for k, v in places)
    assert rows[1].base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and rows[1].spans.startswith(listed)
    assert (rows[1].n_email, rows[1].n_ip, rows[1].n_card, rows[1].n_phone) == (1, 1, 1, 1)
    assert rows[2].spans == "" and rows[2].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_only_terms_that_can_disclose_a_value_are_counted(spark):
    # Made-up codes: term 1 meets value 10 in three documents, term 2 a new value in each, term 3 one value once.
    near = [[(10, 1), (10 + i, 2)] + [(50, 3)] * (i == 0) for i in range(3)]
    found = spark.createDataFrame([(n,) for n in near], "near array<struct<value:long,term:long>>")
    assert [tuple(r) for r in possible_terms(found).collect()] == [(1, 3)]
