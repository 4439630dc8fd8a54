"""Text-corpus operators against brute-force versions, exact round trips and held-out labels.

All texts, pages, addresses and numbers here are made up for the tests.
"""

import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from tabprep.llm import (
    fingerprints,
    licenses,
    main_text,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    toxicity,
    vector_search,
    web_archives,
)

WORDS = [a + b + c for a in ("ba", "ko", "ri", "tu") for b in ("len", "mar", "sto", "vi") for c in ("", "da", "n", "sh", "ty")]


def prose(chance, count):
    return " ".join(chance.choice(WORDS) for _ in range(count))


def odd_docs(spark, rows=()):
    """Documents with NULLs, empty and long texts, repeated rows and columns with common names."""
    chance = random.Random(5)
    texts = [None, "", " \n", "one", "x" * 50_000, prose(chance, 9000)]
    base = [(k, t, None if k % 2 else "en", None, 1, "a") for k, t in enumerate(texts)]
    base += [(3, "one", None, None, 1, "a"), (None, "no id", "en", "s", 1, "a"), (None, None, None, None, None, None)]
    return spark.createDataFrame([*base, *rows], "doc_id long, text string, lang string, source string, id long, kept string")


# ------------------------------------------------------------------ near duplicates


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}


def brute_groups(docs, size, percent):
    sets = {k: shingles(t, size) for k, t in docs}
    group = {k: k for k in sets}

    def top(k):
        return k if group[k] == k else top(group[k])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {k: (len(s), top(k)) for k, s in sets.items()}


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_match_all_pairs(spark, size):
    chance = random.Random(size)
    docs = [(0, ""), (1, None), (2, "Two WORDS"), (3, "two words")]
    for _ in range(12):
        base = prose(chance, chance.choice((6, 40, 150))).split()
        for _ in range(chance.randint(1, 20)):
            copy = list(base)
            for _ in range(chance.randint(0, max(1, len(base) // 18))):
                copy[chance.randrange(len(copy))] = chance.choice(WORDS)
            docs.append((len(docs), " ".join(copy)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), words=size)
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()}
    assert rows == brute_groups(docs, size, 80)


def test_large_buckets_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PAIRED_MEMBERS", 2)
    monkeypatch.setattr(near_duplicates, "BLOCK_ELEMENTS", 600)
    chance = random.Random(9)
    base = prose(chance, 120).split()
    docs = []
    for k in range(60):
        copy = list(base)
        for _ in range(chance.randint(1, 7)):
            copy[chance.randrange(120)] = chance.choice(WORDS)
        docs.append((k, " ".join(copy)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_groups(docs, 5, 80)


def test_one_document_of_each_group_stays(spark):
    docs = odd_docs(spark, [(20, "a b c d e f g", "en", "s", 2, "b"), (21, "A b c d e f g", "en", "s", 2, "b")])
    kept = near_duplicates.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [0, 1, 2, 3, 4, 5, 20]
    assert near_duplicates.one_per_group(docs.limit(0)).count() == 0


# ------------------------------------------------------------------ toxicity


def test_toxicity_on_held_out_documents(spark):
    chance = random.Random(3)
    rows = []
    for k in range(400):
        words = prose(chance, chance.randint(5, 80)).split()
        if k % 4 == 0:
            for _ in range(3):
                words.insert(chance.randrange(len(words)), "zonk" + chance.choice(("er", "ing", "ed", "", "ish")))
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs.where("doc_id < 300"))
    scored = toxicity.score_toxicity(docs, model).collect()
    labels = {k: label for k, _, label in rows}
    right = [(r.score >= 0.5) == bool(labels[r.doc_id]) for r in scored if r.doc_id >= 300]
    assert sum(right) / len(right) >= 0.97
    texts = {k: t for k, t, _ in rows}
    spans = [texts[r.doc_id][s.start : s.end] for r in scored for s in r.spans]
    assert spans and sum("zonk" in s for s in spans) / len(spans) > 0.95


def test_forward_backward_matches_enumeration():
    scores, steps = np.array([1.0, -2.0, 0.5, 3.0]), np.array([[0.3, -0.2], [0.1, 0.4]])
    total, toxic = 0.0, np.zeros(4)
    for code in range(16):
        tags = [code >> k & 1 for k in range(4)]
        weight = np.exp(sum(s for s, t in zip(scores, tags) if t) + sum(steps[a, b] for a, b in zip(tags, tags[1:])))
        total += weight
        toxic += weight * np.array(tags)
    both = toxicity.marginals(np.concatenate((scores, scores[:1])), np.array([0, 0, 4, 5]), steps)
    assert np.allclose(both[:4], toxic / total)
    assert np.isclose(both[4], 1 / (1 + np.exp(-1.0)))


def test_toxicity_of_odd_documents(spark):
    docs = odd_docs(spark)
    model = toxicity.fit_toxicity(docs, docs.withColumn("toxic", docs.id))
    assert toxicity.score_toxicity(docs, model).where("score between 0 and 1").count() == docs.count()
    empty = toxicity.fit_toxicity(docs, docs.withColumn("toxic", docs.id).limit(0))
    assert toxicity.without_toxic(docs, empty).count() == docs.count()
    assert toxicity.without_toxic(docs.limit(0), empty).count() == 0


# ------------------------------------------------------------------ personal data


def brute_spans(text):
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    numbers = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
    out += [("ip", *m.span()) for m in numbers if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and personal_data.luhn(digits):
            out.append(("card", *m.span()))
    return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_patterns_match_plain_expressions():
    chance = random.Random(1)
    for _ in range(20_000):
        text = "".join(chance.choice("ab@@..1122345+- (é") for _ in range(chance.randint(0, 60)))
        assert personal_data.pattern_spans(text) == brute_spans(text)


def made_up_contacts(count):
    chance = random.Random(2)
    digits = lambda n: "".join(chance.choice("0123456789") for _ in range(n))
    texts = []
    for _ in range(count):
        card = next(c for c in iter(lambda: "4" + digits(15), None) if personal_data.luhn(c))
        forms = [f"{prose(chance, 1)}.{digits(2)}@mail.example.com", f"+1 (555) {digits(3)}-{digits(4)}", card, f"10.{chance.randrange(256)}.3.{chance.randrange(256)}"]
        texts.append(f"{prose(chance, 9)} {chance.choice(forms)} {prose(chance, 9)}")
    return texts


def test_field_finds_other_forms_and_leaves_prose_alone():
    weights = personal_data.fit_spans(made_up_contacts(300))
    found = lambda text: [(k, text[a:b]) for k, a, b, _ in personal_data.find_spans(text, weights)]
    assert found("call (555) 123-4567 now") == [("phone", "(555) 123-4567")]
    assert found("write to bela.12 at mail dot example dot com please") == [("email", "bela.12 at mail dot example dot com")]
    assert found("+1 (555) 123-4567 4111111111111111 is hers") == [("card", "4111111111111111"), ("phone", "+1 (555) 123-4567")]
    assert found("on 2024-01-31 at 12:30 we sold 1200 units, see section 3.2.1 and look at the dot") == []


def test_spelled_out_addresses_are_found_without_any_digit():
    weights = personal_data.fit_spans(made_up_contacts(300))
    around = "we read and write a lot of plain prose here, and then some more "
    for address in ("john(at)example.com", "john [at] example.com", "john (AT) mail (Dot) example Dot com", "john.doe at example.com", f"{'n' * 60}(at)example.com"):
        text = f"{around}{address} {around}"
        assert personal_data._may_hold(text)
        assert [(k, text[a:b]) for k, a, b, _ in personal_data.find_spans(text, weights)] == [("email", address)]
    for text in ("look at example.com for more", "we met at home.The dog ran", "he was at St.Petersburg then"):
        assert personal_data.find_spans(text, weights) == []


def test_added_spans_do_not_hang_on_digits_nearby():
    weights = personal_data.fit_spans(made_up_contacts(300))
    found = lambda text: [(k, text[a:b]) for k, a, b, _ in personal_data.find_spans(text, weights)]
    for text in ("look at example.com for 24 more", "3 of us met at home.The dog ran", "order 5551234567 was sent", "item 4111.1111.1111.1112 is new"):
        assert found(text) == []
    assert found("paid by 4111.1111.1111.1111 today") == [("card", "4111.1111.1111.1111")]


def test_redaction_of_odd_documents(spark):
    docs = odd_docs(spark, [(9, "mail a.b@c.example and 10.0.0.1!", "en", "s", 1, "a")])
    clean = personal_data.redact(docs, personal_data.fit_personal_data(docs))
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert clean.where("doc_id = 9").first().text == "mail <EMAIL> and <IP>!"
    assert clean.where("text is null").count() == docs.where("text is null").count()
    assert personal_data.find_personal_data(docs.limit(0), {}).count() == 0


# ------------------------------------------------------------------ mixing


def test_raked_shares_meet_all_targets(spark):
    cells = [("a", "en", "x", 900), ("a", "de", "x", 50), ("b", "en", "y", 30), ("b", "de", "x", 15), (None, "en", "x", 5)]
    cells = spark.createDataFrame(cells, "source string, lang string, topic string, tokens long")
    rows = mixing.rake(cells, {"lang": {"en": 0.7, "de": 0.3}}).collect()
    assert abs(sum(r.share for r in rows) - 1) < 1e-3
    assert abs(sum(r.share for r in rows if r.lang == "de") - 0.3) < 5e-3
    wanted = {"a": 950**0.85, "b": 45**0.85, None: 5**0.85}
    for source, weight in wanted.items():
        assert abs(sum(r.share for r in rows if r.source == source) - weight / sum(wanted.values())) < 5e-3


def test_redacted_contacts_keep_their_topic(spark):
    texts = ["mail a.b@c.example now", "call +1 (555) 123-4567 now", "plain words"]
    docs = personal_data.redact(spark.createDataFrame([(t,) for t in texts], "text string"), {})
    assert [r[0] for r in docs.select(mixing.topic_of(docs.text)).collect()] == ["contact", "contact", "prose"]


def test_mixing_thins_the_hot_source(spark):
    chance = random.Random(4)
    rows = [(k, prose(chance, 20), "en", "hot" if k % 10 < 7 else f"s{k % 3}") for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mixing.mix_documents(docs)
    share = mixed.where("source = 'hot'").count() / mixed.count()
    wanted = 0.7**0.85 / (0.7**0.85 + 3 * 0.1**0.85)
    assert abs(share - wanted) < 0.03
    assert mixed.exceptAll(mixing.mix_documents(docs.repartition(7))).count() == 0
    odd = odd_docs(spark)
    assert mixing.mix_documents(odd).where("text is null").count() == 2
    assert mixing.mix_documents(odd.limit(0)).count() == 0


# ------------------------------------------------------------------ packing


def test_plan_fills_exact_complements_first():
    plan = packing.plan_packing({7: 10, 3: 4, 2: 6, 1: 6}, 10)
    assert sum(count for _, count in plan) == 10
    used = {}
    for pattern, count in plan:
        assert sum(pattern) <= 10
        for length in pattern:
            used[length] = used.get(length, 0) + count
    assert used == {7: 10, 3: 4, 2: 6, 1: 6}


def test_packed_tokens_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = odd_docs(spark, [(30, "It's <|endoftext|> 12.5% Ünï İ é, don't!! x.y z 'S", None, None, 1, "")])
    packed = packing.pack(packing.token_pieces(docs, path), 2048).collect()
    plain, ids = Tokenizer.from_file(path), {}
    for row in packed:
        if row.doc_id is not None and row.doc_id != 3:
            ids.setdefault(row.doc_id, {})[row.start] = np.frombuffer(row.ids, "<u4").tolist()
    for row in docs.where("doc_id is not null and doc_id <> 3").collect():
        parts = ids[row.doc_id]
        assert [i for start in sorted(parts) for i in parts[start]] == [*plain.encode(row.text or "", add_special_tokens=False).ids, 0]
    sequences = {}
    for row in packed:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    assert packing.pack(packing.token_pieces(docs.limit(0), path)).count() == 0


def test_later_tasks_know_the_words_of_earlier_ones(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = pa.array(["One two, three", None, "  ", "two 2"])
    first = packing.word_tokenizer(path)(texts)
    monkeypatch.setattr(packing.WordTokenizer, "_learn", None)
    again = packing.word_tokenizer(path)(texts)
    plain = Tokenizer.from_file(path)
    expected = [plain.encode(text or "", add_special_tokens=False).ids for text in texts.to_pylist()]
    assert [ids.tolist() for ids in first] == [ids.tolist() for ids in again] == expected


# ------------------------------------------------------------------ web archives and pages


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a.example", "<p>ä</p>"), (5, "http://b.example", "<p>ä</p>"), (2, None, None), (3, "u\r\nv", ""), (4, "x", "y" * 99_999), (None, "n", "z")]
    packages = web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{tmp_path}")
    rows = {r.page_id: r for r in web_archives.read_archives(packages).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in rows.items()} == {
        1: ("revisit", 5, 9), 5: ("response", None, 9), 2: ("revisit", 3, 0), 3: ("response", None, 0), 4: ("response", None, 99_999), None: ("response", None, 1)
    }
    assert rows[5].payload.decode() == "<p>ä</p>" and rows[4].payload.decode() == "y" * 99_999
    assert rows[1].payload_digest == web_archives.digest_of("<p>ä</p>".encode())
    files, path = fs.FileSystem.from_uri(packages.first().path)
    with files.open_input_file(path) as source:
        assert set(web_archives.read_directory(source)) == {web_archives.WARC_MEMBER, web_archives.INDEX_MEMBER}


PAGE = """<html><head><title>t</title><script>var x = "</p><p>no";</script></head><body><nav><a href=/>Home</a></nav>
<div class="cookie-banner">We use cookies on this site, as everyone does these days.</div>
<{0}><h1>Fish &amp; chips</h1><p>The first   paragraph is <b>rather</b> long, so that it looks like real text to a reader.
<p>Short.<div class="comments"><p>I do not agree with this article at all, and I have many reasons for that.</p></div></{1}>
<aside>Read more of our stories here.</aside><footer>(c) site</footer></body>"""


def test_main_text_of_named_and_semantic_layouts(spark):
    wanted = "Fish & chips\n\nThe first paragraph is rather long, so that it looks like real text to a reader.\n\nShort."
    html = [PAGE.format("article", "article"), PAGE.format('div id="main-content"', "div"), None, "", "<", "<p>" * 20_000]
    pages = spark.createDataFrame([(k, h, "") for k, h in enumerate(html)], "page_id long, html string, text string")
    found = main_text.extract_main_text(pages, main_text.fit_main_text(pages))
    assert [r.text for r in found.orderBy("page_id").collect()][:4] == [wanted, wanted, "", ""]
    assert main_text.extract_main_text(pages.limit(0), main_text.fit_main_text(pages.limit(0))).count() == 0


def test_formulas_and_objects_stay_in_the_article():
    formula = '<math alttext="a > b"><mi>x</mi><mo>=</mo><mrow><mn>1</mn></mrow></math>'
    html = f"""<article><p>We know <svg class="icon" viewBox="0 0 1 1"/>that {formula} holds<math/>, see
<object data="f.pdf"><param name="a" value="b"/>the drawing</object> here.</p><svg><text>no</text></svg><p>The end.</p></article>"""
    assert [b.text for b in main_text.leaf_blocks(html)] == ["We know that x=1 holds, see the drawing here.", "The end."]
    assert [b.text for b in main_text.leaf_blocks("<p>a <math><mi>x</mi><p>b")] == ["a", "x", "b"]


def test_side_matter_and_unclosed_elements_around_an_article():
    model = main_text.fit_pages([PAGE.format("article", "article")] * 20)
    long = "This paragraph is long enough to look like the text of an article to any reader."

    def found(html):
        blocks = main_text.leaf_blocks(html)
        return [b.text for b, main in zip(blocks, model.labels(blocks)) if main]

    for name in ("advertisement", "cookie-notice", "newsletter-signup"):
        assert found(f'<article><p>{long}</p><p class="{name}">{long} Buy now.</p><p>{long}</p></article>') == [long, long]
    for opened in ("<button>Share", '<svg class="icon">', "<select><option>", "<noscript>"):
        assert found(f"<article><p>{long}</p>{opened}<p>{long}</p><button>Like</button><p>{long}</p></article>") == [long] * 3
    for name in ("social-sciences", "category-notices tag-share", "post search-engines"):
        assert found(f'<nav>Home</nav><article class="{name}"><p>{long}</p></article>') == [long]
    assert main_text.telling_words("sidebarLeft") == ["sidebar", "left"]


def test_expected_neighbours_match_enumeration():
    chance = np.random.default_rng(4)
    scores, transitions = chance.normal(size=7), chance.normal(size=(2, 2))
    first, pairs = np.array([0, 4, 7]), np.array([0, 1, 2, 4, 5])
    wanted = np.zeros((2, 2))
    for low, high in ((0, 4), (4, 7)):
        ways = list(itertools.product((0, 1), repeat=high - low))
        weight = [np.exp(np.dot(w, scores[low:high]) + sum(transitions[a, b] for a, b in zip(w, w[1:]))) for w in ways]
        for way, share in zip(ways, np.array(weight) / sum(weight)):
            for a, b in zip(way, way[1:]):
                wanted[a, b] += share
    got = main_text.neighbours(scores, *toxicity.messages(scores, first, transitions), transitions, pairs)
    assert np.allclose(got, wanted)


# ------------------------------------------------------------------ licences, fingerprints, vectors


def test_license_notices_in_texts(spark):
    chance = random.Random(6)
    rows = [(40, f"{prose(chance, 500)}\nreleased under the MIT license. ä {prose(chance, 50)}", None, None, 1, "")]
    rows += [(41, "ä " + licenses.NOTICES["MIT text"].replace("free of charge", "at no charge"), None, None, 1, ""), (42, "under the license", None, None, 1, "")]
    docs = odd_docs(spark, rows)
    found = {(r.doc_id, r.license): rows[r.doc_id - 40][1][r.start : r.end] for r in licenses.scan_licenses(docs).collect()}
    assert set(found) == {(40, "MIT"), (41, "MIT text")}
    assert found[40, "MIT"] == "released under the MIT license"
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def notices_in(text):
    words = licenses.find_words(licenses.pa.array([text]), licenses.NOT_ALPHANUMERIC)
    return [name for _, name, *_ in licenses.NoticeIndex(licenses.NOTICES).search(words)]


def test_usual_wordings_headers_and_full_texts_are_known():
    texts = {
        "Licensed under the MIT License": "MIT",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "It is licensed under the GNU General Public License.": "GPL-1.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.": "GPL-3.0 header",
        licenses.NOTICES["GPL-3.0 text"].replace("patent", "Patents"): "GPL-3.0 text",
        licenses.NOTICES["AGPL-3.0 text"]: "AGPL-3.0 text",
        licenses.NOTICES["LGPL-2.1 text"]: "LGPL-2.1 text",
        licenses.NOTICES["ISC text"]: "ISC text",
    }
    for text, name in texts.items():
        assert notices_in(f"some words before. {text} and some words after it") == [name]


def test_neighbouring_notices_stay_apart():
    assert notices_in("Released under the MIT License. Released under the MIT License.") == ["MIT", "MIT"]
    assert notices_in("Licensed under CC BY 4.0. Licensed under CC BY-NC 4.0.") == ["CC-BY-4.0", "CC-BY-NC-4.0"]
    text = licenses.NOTICES["MIT text"]
    assert notices_in(f"{text} {text.replace('modify', 'change or modify')} {text}") == ["MIT text"] * 3


def test_fingerprints_follow_similarity_and_ids(spark):
    chance = random.Random(8)
    rows = [(100 + k, prose(chance, 30), None, None, 1, "") for k in range(60)] + [(90, "same text", None, None, 1, ""), (91, "same text", None, None, 1, "")]
    docs = odd_docs(spark, rows)
    found = fingerprints.compare_with_edits(docs, fingerprints.build_lexicon(docs)).collect()
    assert len(found) == docs.count()
    by_id = {r.doc_id: r for r in found}
    assert by_id[90].fingerprint == by_id[91].fingerprint and by_id[91].near_next == 1.0
    order = sorted((r for r in docs.collect() if r.doc_id is not None), key=lambda r: (-r.doc_id, r.text or ""))
    after = {a.doc_id: b.text or "" for a, b in zip(order, order[1:])}
    for row in order[:60]:
        n = len(row.text)
        edited = row.text[: n - n // 2] + after[row.doc_id][: n // 2]
        assert by_id[row.doc_id].edited_sha256 == fingerprints.hashlib.sha256(edited.encode()).hexdigest()
    assert fingerprints.compare_with_edits(docs.limit(0), np.empty(0, np.uint64)).count() == 0


@pytest.mark.parametrize("broadcast", [10 << 20, 0])
def test_vector_search_matches_brute_force(spark, monkeypatch, broadcast):
    monkeypatch.setattr(vector_search, "BROADCAST_BYTES", broadcast)
    monkeypatch.setattr(vector_search, "BLOCK", 20)
    chance = np.random.default_rng(1)
    rows = [(k, chance.integers(-50, 50, 8 if k % 5 else 3).tolist()) for k in range(300)]
    rows += [(300, rows[7][1]), (301, None), (302, [1, None, 3]), (None, [1] * 8), (303, [])]
    table = spark.createDataFrame(rows, "id long, vector array<long>").repartition(5)
    found = vector_search.top_k(table, table.where("id % 7 = 0"), 4)
    whole = {k: v for k, v in rows if k is not None and v and None not in v}
    expected = []
    for q in (k for k in whole if k % 7 == 0):
        scores = sorted((-int(np.dot(v, whole[q])), k) for k, v in whole.items() if k != q and len(v) == len(whole[q]))
        expected += [(q, rank, k, -score) for rank, (score, k) in enumerate(scores[:4], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert vector_search.top_k(table.limit(0), table.limit(0), 4).count() == 0


def test_lexicon_counts_only_named_terms_and_misses_none(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "LEAST_SHARE", 0.05)
    chance = random.Random(9)
    rare = [f"r{k}" for k in range(300)]
    docs = [(k, " ".join(chance.sample(WORDS, 5) + chance.sample(rare, 4))) for k in range(400)] + [(400, None), (401, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(7)
    band = [r["term"] for r in fingerprints.document_frequencies(table).where("docs >= 0.05 * 402 and docs <= 0.2 * 402").collect()]
    expected = np.sort(np.array(band, dtype=np.int64).view(np.uint64))
    assert len(expected) > 10
    assert (fingerprints.build_lexicon(table) == expected).all()
    monkeypatch.setattr(fingerprints, "NAMED_TERMS", 3)
    assert (fingerprints.build_lexicon(table) == expected).all()
