"""Text operators on small made-up rows, against direct computations."""

import hashlib
import io
import itertools
import math
import os
import random
import zipfile
import zlib
from collections import Counter

import numpy as np
import pytest

from corpus_pipeline import balance_sources
from grantlens.llm.language_model import Model, Vocabulary, score_documents
from grantlens.llm.mixing import mix_sources
from grantlens.llm.near_duplicates import near_duplicate_groups, super_min_hash
from grantlens.llm.nearest import nearest_vectors
from grantlens.llm.packing import pack_documents, plan_sequences
from grantlens.llm.page_text import extract_page_text
from grantlens.llm.personal_data import find_personal_data, hide_personal_data
from grantlens.llm.quality import COMMON_WORDS, quality_verdicts
from grantlens.llm.repeated_passages import remove_repeated_passages
from grantlens.llm.web_archives import archive_folder, read_archives, read_directory, write_archives

SCHEMA = "doc_id long, text string, lang string, source string, id string, block int"


def made_up_texts() -> list[str | None]:
    """Made-up prose with copies, shared passages, and odd texts."""
    draw = random.Random(3)
    words = [f"{a}{b}" for a in "the of and ka lo mi".split() for b in ("", "ra", "to.", "né", "ß")]
    plain = [" ".join(draw.choices(words, k=draw.choice([60, 150, 400]))) for _ in range(24)]
    shared = " ".join(draw.choices(words, k=40))
    near = plain[0].split()
    near[30] = "changed"
    return [None, "", " \n\t", "one two", "one two", "Same text", *plain, plain[1], " ".join(near),
            f"{plain[2]} {shared}", f"{shared} {plain[3]}", "x" * 50_000, "a\x0bb c  d "]


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up_texts()
    return spark.createDataFrame([(i, t, ["en", None][i % 2], ["big", "big", "small", None][i % 4], "x", i)
                                  for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_signature_estimates_overlap():
    draw = np.random.default_rng(1)
    left = np.unique(draw.integers(0, 2 ** 63, 600).astype(np.uint64))
    right = np.concatenate((left[:400], np.unique(draw.integers(0, 2 ** 63, 200).astype(np.uint64))))
    a, b = super_min_hash([left, right], 512)
    assert abs((a == b).mean() - 400 / (len(left) + len(right) - 400)) < 0.08


def test_short_near_copies_are_all_found(spark):
    """Texts of 8 words and the same with a ninth share 6 of 7 shingles."""
    texts = [" ".join(f"w{i}x{k}" for k in range(n)) for i in range(300) for n in (8, 9)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(spark, rows, shingle=3, percent=85).collect()}
    assert got == {i: i - i % 2 for i in range(len(texts))}


def test_copies_with_many_edits_match_all_pairs(spark):
    """Near copies of one text, half of them too far from the first to link with it."""
    draw = np.random.default_rng(4)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(80):
        words = list(base)
        for at in draw.choice(120, i % 8, replace=False):
            words[at] = f"v{draw.integers(3)}"
        texts.append(words)
    sets = [{tuple(w[i:i + 3]) for i in range(len(w) - 2)} for w in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(spark, rows, shingle=3, percent=85).collect()}
    assert len(set(group)) > 1 and got == dict(enumerate(group))


def test_near_duplicates_match_all_pairs(spark, docs):
    sets = []
    for text in made_up_texts():
        w = [x.lower() for x in words_of(text)]
        sets.append({tuple(w[i:i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set()))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in near_duplicate_groups(spark, docs, shingle=3, percent=85).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
    assert len(set(group)) < len(sets) - 2


def test_repeated_passages_match_direct_search(spark, docs):
    seen: dict[tuple, int] = {}
    expected = {}
    for i, text in enumerate(made_up_texts()):
        w = words_of(text)
        keep = [True] * len(w)
        for j in range(len(w) - 12):
            if seen.setdefault(tuple(w[j:j + 13]), i) < i:
                keep[j:j + 13] = [False] * 13
        expected[i] = (len(w), keep.count(False), b" ".join(x for x, k in zip(w, keep, strict=True) if k).decode())
    got = {r[0]: tuple(r)[1:] for r in remove_repeated_passages(spark, docs).collect()}
    assert got == expected
    assert sum(e[1] for e in expected.values()) > 100


def test_quality_counts_and_verdicts(spark):
    good = " ".join(f"The word{i} of a{i} and that b{i} is in c{i}." for i in range(20))
    noise = "### ".join(f"w{i}%%%" for i in range(80))
    docs = spark.createDataFrame([(0, None, None, None, None, None)] + [(100 + i, f"{good} z{i}", "en", "s", "x", 0) for i in range(9)]
                                 + [(200, noise, "en", "s", "x", 0), (201, "again " * 90, "en", "s", "x", 0)], SCHEMA)
    got = {r.doc_id: r for r in quality_verdicts(spark, docs).collect()}
    assert got[0].n_words == 0 and not got[0].kept
    assert got[100].kept and not got[200].kept
    assert got[201].base_failed and got[201].n_repeat_words == 90
    assert got[200].n_symbols == noise.count("#") + noise.count("%")


def test_clean_short_texts_are_kept(spark):
    """Texts of 55 and of 900 words, drawn alike: no short one fails for being short."""
    draw = random.Random(6)

    def word():
        if draw.random() < 0.35:
            return draw.choice(COMMON_WORDS["en"])
        marked = draw.random() < 0.1
        return draw.choice(["Kalo", "Mira", "1984,", "(rono)"] if marked else ["kalo", "mira", "tesu"]) + draw.choice("abcdefg")

    rows = [(i, " ".join(word() for _ in range(55 if i < 300 else 900)), "en", "s", "x", 0) for i in range(600)]
    got = quality_verdicts(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r.kept for r in got)


def test_personal_values_and_disclosing_terms(spark):
    # Made-up people and numbers.
    rows = [(i, f"part{i} Zorblax <zo@example.org> word{i} it is", "en", "s", "x", 0) for i in range(4)]
    rows += [(10, "card 4111 1111 1111 1111 ip 10.0.0.300 and 10.0.0.30 call +1 (555) 010-9999.", "en", "s", "x", 0),
             (11, None, "en", "s", "x", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: [(s.kind, docs_text(rows, r.doc_id)[s.start:s.stop]) for s in r.spans]
           for r in find_personal_data(spark, docs).collect()}
    assert got[0][0] == ("email", "zo@example.org") and ("remove", "Zorblax") in got[0]
    assert got[10] == [("ip", "10.0.0.30"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert got[11] == []
    hidden = {r.doc_id: r.text for r in hide_personal_data(spark, docs).collect()}
    assert "zo@example.org" not in hidden[0] and "[email]" in hidden[0] and hidden[11] is None


def docs_text(rows, doc_id):
    return next(r[1] for r in rows if r[0] == doc_id)


def test_language_model_beats_word_counts(spark):
    draw = random.Random(5)
    tongues = [[f"{a}{b}" for a in letters for b in "aeiou"] for letters in ("bcd", "xyz")]
    rows = [(i, " ".join(draw.choices(tongues[i % 2], k=80)), "en", "s", "x", 0) for i in range(400)]
    docs = spark.createDataFrame([*rows, (1000, None, None, None, None, None)], SCHEMA)
    got = score_documents(spark, docs).toPandas().set_index("doc_id")
    test = got[got.held_out]
    assert got.loc[1000].n_tokens == 1 and len(got) == 401
    assert test.score.sum() > 0.9 * test.base_score.sum() and (got.n_known == got.n_tokens).all()


def test_language_model_counts_match_brute_force(spark, docs):
    got = {r.doc_id: r for r in score_documents(spark, docs).collect()}
    texts = {i: [*(w.lower() for w in words_of(t)), None] for i, t in enumerate(made_up_texts())}
    seen = Counter(w for i, t in texts.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in t)
    total = sum(seen.values())
    assert len(got) == len(texts)
    for i, tokens in texts.items():
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in tokens)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (
            len(tokens), sum(w in seen for w in tokens), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0


def test_language_model_is_normalised():
    draw = np.random.default_rng(2)
    counts = np.concatenate((draw.integers(1, 50, 14), [0, 0], [7, 3, 0, 2]))
    known = Vocabulary(4, np.arange(14), np.arange(14), np.arange(3), counts, np.ones(20))
    model = Model(known)
    model.vectors[:, 1:] *= 20
    units = np.arange(20)
    for two, one in ((0, 3), (20, 20), (17, 5)):
        found = model.log_probabilities(np.full(20, two), np.full(20, one + model.start + 1), units)
        assert (10 ** found).sum() == pytest.approx(1, abs=1e-5)


def test_packing_loses_nothing(spark, docs):
    rows = pack_documents(spark, docs, os.environ["TOKENIZER_DIR"], capacity=256).collect()
    places: dict[int, list] = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in places.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 256
    assert {r.doc_id for r in rows} == set(range(len(made_up_texts())))
    assert len(places) <= 1.05 * sum(r.length for r in rows) / 256 + 1


def test_plan_covers_the_histogram():
    histogram = {3: 50, 5: 20, 6: 31, 10: 4}
    placed: dict[int, int] = {}
    for times, filling in plan_sequences(histogram, 10):
        assert sum(filling) <= 10
        for length in filling:
            placed[length] = placed.get(length, 0) + times
    assert placed == histogram


def test_mixture_meets_the_limit(spark, docs):
    rows = mix_sources(spark, docs, repetition_limit=2.0).collect()
    assert len(rows) == docs.count() and min(r.copies for r in rows) == 1 and max(r.copies for r in rows) <= 3
    read = {}
    for r in rows:
        held = read.setdefault(r.source, [0, 0])
        held[0] += r.n_tokens
        held[1] += r.n_tokens * r.copies
    assert all(b <= 2 * a for a, b in read.values())


def test_pipeline_repeats_small_sources_like_the_mixture(spark):
    rows = [(i, "one two three four", "en", "small" if i < 10 else "big", "x", 0) for i in range(100)]
    mixed = balance_sources(spark, spark.createDataFrame(rows, SCHEMA), "")
    # The power that meets the limit of 4 is found from below, so a last copy can be missing.
    assert mixed.where("source = 'small'").count() in (39, 40) and mixed.where("source = 'big'").count() == 90


def test_nearest_vectors_match_search_of_all(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(600, 8)).astype(np.float32)
    vectors[50:90] = vectors[49]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1100, [0.0] * 8), (1200, [float("nan")] * 8), (1300, [None] * 8)]
    got = nearest_vectors(spark, spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()
    found = {(r.query_id, r.vec_id) for r in got}
    best = set()
    for q in range(0, 600, 100):
        far = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(axis=1))
        far[q] = np.inf
        best |= {(q, int(i)) for i in np.lexsort((np.arange(600), far))[:10]}
    assert len(found) == 60 and len(found & best) >= 54


def test_page_text_without_the_frame(spark):
    # Made-up pages.
    page = ("<html><head><title>T</title><script>a='</p>'</script></head><body><header>Site</header><nav><a>Menu</a></nav>"
            "<div class='cookie-notice'>We use</div><article><h1>Head {0}</h1><p>One <b>bo</b>ld &amp;\n two {0}<br>x</p>"
            "<div id='comments'><p>First!</p></div></article><aside>More</aside><form>Search</form></body></html>")
    bare = "<body><div class='menu'>M</div><div class='text'><p>Story {0}</p></div><div>Same line</div></body>"
    rows = [(i, "http://a.example/x", page.format(i), 1) for i in range(4)]
    rows += [(10 + i, "http://b.example/x", bare.format(i), 1) for i in range(4)]
    rows += [(20, None, None, 1), (21, "http://a.example/y", "", 1)]
    got = {r.page_id: r.text for r in extract_page_text(
        spark, spark.createDataFrame(rows, "page_id long, url string, html string, host int")).collect()}
    assert got[0] == "Head 0 One bold & two 0 x" and got[11] == "Story 1"
    assert got[20] == got[21] == ""


def test_article_inside_a_holder_named_like_a_frame(spark):
    # Made-up pages.
    page = ("<body><div class='content-sidebar-wrap'><main><p>Story {0}</p><div class='comments'><p>First!</p></div></main>"
            "<div class='sidebar'>More</div></div></body>")
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(4)]
    got = extract_page_text(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Story {i}" for i in range(4)}


def test_only_repeated_blocks_are_left_out(spark):
    # Made-up pages.
    rows = [(i, "http://a.example/x", f"<body><h1>Head {i}</h1><p>One {i}</p><p>Two {i}</p><p>(c) Site</p></body>") for i in range(4)]
    got = extract_page_text(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Head {i} One {i} Two {i}" for i in range(4)}


def test_archives_round_trip(spark):
    html = [None, "", "short", "short", "long " * 40, "long " * 40, "é" * 100, "long " * 40]
    pages = spark.createDataFrame([(i, f"http://x.example/{i}", h, "x") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, digest string")
    got = {r.page_id: r for r in read_archives(spark, write_archives(spark, pages, archive_folder(spark))).collect()}
    for i, h in enumerate(html):
        raw = (h or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 4) if i in (5, 7) else ("response", None))


def test_directory_of_a_wide_package():
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as package:
        with package.open(zipfile.ZipInfo("a"), "w", force_zip64=True) as member:
            member.write(b"hello")
        package.writestr("b", b"world!")
    members = read_directory(held, len(held.getvalue()))
    assert {n: held.getvalue()[m.offset:m.offset + m.size] for n, m in members.items()} == {"a": b"hello", "b": b"world!"}


@pytest.mark.parametrize("job", [
    near_duplicate_groups, remove_repeated_passages, quality_verdicts, find_personal_data, score_documents, mix_sources,
    lambda spark, docs: pack_documents(spark, docs, os.environ["TOKENIZER_DIR"])])
def test_empty_tables_give_no_rows(spark, empty, job):
    assert job(spark, empty).count() == 0
