"""Every stage of the corpus pipeline on made-up documents with odd rows and extra columns."""

import random
from collections import Counter

import pytest

from corpus_pipeline import (
    balance_sources,
    hide_people,
    keep_good_documents,
    keep_one_of_each_group,
    pack,
)

SCHEMA = "doc_id long, text string, lang string, source string, copies int, copy string, row int, id string, n_chars long"
COMMON = "the of and to in is that it for was on are with as be this at by from have".split()


def story(seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice([draw.choice(COMMON), f"word{draw.choice('abcdefgh')}{draw.choice('stuvw')}"])
                    for _ in range(120)) + "."


def made_up(texts):
    return [(i, t, "en", ["big", None][i == 3], 5, "x", 6, "y", len(t or "")) for i, t in texts]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [(i, story(i)) for i in range(8)] + [(20, story(0)), (21, None), (22, ""), (None, story(9)), (7, story(7)),
                                                (23, "call me at me@mail.example")]
    return spark.createDataFrame(made_up(texts), SCHEMA)


def test_one_document_of_each_group_stays(spark, docs):
    kept = keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([*range(8), 7, 21, 22, 23])


def test_short_texts_are_rejected(spark, docs):
    kept = keep_good_documents(spark, docs, "")
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert not ids & {21, 22, 23, None} and ids <= {*range(8), 20}


def test_personal_data_is_hidden_and_the_rest_unchanged(spark, docs):
    hidden = hide_people(spark, docs, "")
    assert hidden.columns == docs.columns
    before, after = ([tuple(r) for r in d.where("doc_id is null or doc_id != 23").collect()] for d in (docs, hidden))
    assert Counter((r[:-1]) for r in before) == Counter((r[:-1]) for r in after)
    changed = hidden.where("doc_id = 23").first()
    assert (changed.text, changed.n_chars) == ("call me at [email]", 18)
    assert hide_people(spark, docs.drop("n_chars"), "").columns == docs.drop("n_chars").columns


def test_mixing_keeps_every_document(spark, docs):
    mixed = balance_sources(spark, docs, "")
    assert mixed.columns == docs.columns and {(r.copies, r.copy, r.row) for r in mixed.collect()} == {(5, "x", 6)}
    assert not Counter(map(tuple, docs.collect())) - Counter(map(tuple, mixed.collect()))


def test_packing_places_every_document(spark, docs):
    assert {r.doc_id for r in pack(spark, docs, "").collect()} >= {*range(8), 20, 21, 22, 23}


@pytest.mark.parametrize("stage", [keep_good_documents, keep_one_of_each_group, hide_people, balance_sources, pack])
def test_empty_tables_pass_through(spark, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), "").count() == 0
