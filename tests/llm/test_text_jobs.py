"""Text jobs against brute force, exact round trips and held-out accuracy. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from martline.llm import decontaminate, language, neardup, packing, personal, quality, repeats, tokenize, toxicity, weak_labels

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and long texts, repeated rows, and a column whose name the jobs use themselves."""
    base = prose(1, 300)
    texts = [base, base, base.replace(" ", "  ", 3), base + " one more", None, "", " \n\t", "Two words", "x" * 50_000, prose(2, 200) + base, prose(3, 4_000)]
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "web", len(t or ""), "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA).cache()


def texts_of(df) -> list[tuple[int, str]]:
    return [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]


def test_encoding_equals_the_tokenizers_library(spark, odd_docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = tokenize.default_path()
    theirs, ours = tokenizers.Tokenizer.from_file(path), tokenize.Vocabulary.load(path)
    special = ["Hello <|endoftext|>wörld! ΑΣ İ\x1cx it's", "aaaaaaa aaa", "don't 'SS we'll", "日本 123", "́a", "x\x00y", None, ""]
    for text in [*special, *(t for _, t in texts_of(odd_docs))]:
        want = theirs.encode(text or "", add_special_tokens=False).ids
        packed = ours.encode([text])[0]
        assert np.frombuffer(packed, "<u4").tolist() == want
        assert ours.decode(packed) == theirs.decode(want, skip_special_tokens=False)
    assert tokenize.token_digests(odd_docs, ours).count() == odd_docs.count()


def assert_repeats_are_gone(docs, length=400):
    data = [(d, (t or "").encode()) for d, t in texts_of(docs)]
    seen = Counter(b[i : i + length] for _, b in data for i in range(len(b) - length + 1))
    want = Counter()
    for doc_id, text in data:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = True
        want[doc_id, np.frombuffer(text, np.uint8)[~gone].tobytes(), int((np.diff(gone.astype(int), prepend=0) == 1).sum())] += 1
    got = Counter((r.doc_id, bytes(r.bytes), r.n_spans) for r in repeats.without_repeats(docs, length).collect())
    assert got == want


def test_repeated_strings_against_brute_force(odd_docs):
    assert_repeats_are_gone(odd_docs)


def test_runs_of_one_character_and_short_periods(spark):
    noise = lambda seed: "".join(random.Random(seed).choices("abcdefgh ", k=300))
    texts = ["x" * 5000, noise(1) + "x" * 399 + noise(2), noise(3) + "x" * 400, "ab" * 200, noise(4) + "ab" * 300 + noise(5), "-" * 401, "=" * 400, noise(6) + "123" * 2000 + noise(1)]
    assert_repeats_are_gone(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = repeats._marks(spark.createDataFrame([(1, "x" * 50_000)], "doc_id long, text string"), 400)
    assert rows.count() < 1000


def test_near_duplicates_against_all_pairs(odd_docs):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return frozenset(tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()

    sets = {d: shingles(t) for d, t in texts_of(odd_docs)}
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in neardup.near_duplicates(odd_docs, 3, 85).collect()}
    assert got == {(d, len(s), group[d]) for d, s in sets.items()}


def test_a_large_group_hides_no_link_between_others(spark):
    """Two invented texts, alike enough to be linked, share buckets only together with 400 copies of a form."""
    words = lambda kind, size: [f"{kind}0x{i}" for i in range(size)]
    body = words("body", 200)
    texts = [" ".join([*body, *words("form", 48), f"copy{i}"]) for i in range(400)]
    texts += [" ".join([*body, *words(kind, 42)]) for kind in ("left", "right")]
    docs = spark.createDataFrame([(i, t, None, None, 0, "") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.component_id for r in neardup.near_duplicates(docs, 1, 70).collect()}
    assert got == {i: 0 if i < 400 else 400 for i in range(402)}


def test_personal_data_against_plain_patterns():
    rng = random.Random(5)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(5_000):
        text = "".join(rng.choices("a@.1 +-2(0%", k=rng.randint(0, 24)))
        assert [s[1:] for s in personal.find_spans(text) if s[0] == 0] == [m.span() for m in email.finditer(text)]
    text = "ask a.b@c.de or 4111 1111 1111 1111, +1 (377) 555-0271, 10.0.0.256, 10.0.0.25"
    assert [personal.KINDS[s[0]] for s in personal.find_spans(text)] == ["email", "card", "phone", "ip"]
    assert personal.mask(text, None) == "ask [EMAIL] or [CARD], [PHONE], 10.0.0.256, [IP]"


def test_words_that_reveal_an_address_are_masked(spark):
    rows = [(i, f"{prose(i, 9)} zebrafish mail to me@x.org {prose(99 + i, 9)}", None, None, 0, "") for i in range(5)]
    docs = spark.createDataFrame(rows + [(i, prose(i, 30), None, None, 0, "") for i in range(10, 60)], SCHEMA)
    masked = {r.doc_id: r.text for r in personal.redact(spark, docs, "").collect()}
    assert len(masked) == 55 and all("[TERM]" in masked[i] and "zebrafish" not in masked[i] for i in range(5))
    assert masked[10] == prose(10, 30)


def test_a_revealing_word_is_masked_all_over_its_document(spark):
    """An invented name stands beside the only mention of an invented address, and again far away from it."""
    far = f"Contact Zebediah at me@x.org today {prose(1, 60)} Thanks, zebediah"
    rows = [(0, far, None, None, 0, "")] + [(i, f"{prose(1, 60)} today", None, None, 0, "") for i in range(1, 60)]
    masked = {r.doc_id: r.text for r in personal.redact(spark, spark.createDataFrame(rows, SCHEMA), "").collect()}
    # Other words that only this text has are no names, and stay.
    assert masked[0] == f"Contact [TERM] at [EMAIL] today {prose(1, 60)} Thanks, [TERM]"
    assert masked[1] == rows[1][1]


def test_benchmark_windows_against_brute_force(spark, odd_docs):
    items = [(1, prose(1, 300)[100:300]), (None, prose(3, 900)[-200:]), (2, "two WORDS"), (3, None), (4, "?"), (4, prose(3, 60))]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = {tuple(w[i : i + 10]): str(k or "") for k, t in items if (w := words(t)) for i in range(max(1, len(w) - 9))}
    want = {}
    for doc_id, text in texts_of(odd_docs):
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if (item := windows.get(tuple(own[i : i + size]))) is not None:
                    hit.update(range(i, i + size))
                    found.update({item} - {""})
        want[doc_id] = (len(own), len(hit), sorted(found))
    got = decontaminate.overlaps(odd_docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == want


def test_quality_counts_and_junk(spark, odd_docs):
    junk = [(1_000 + i, re.sub(" ", "### ", prose(i, 60)), "en", "web", 0, "") for i in range(5)]
    clean = [(2_000 + i, prose(i + 50, 60), "en", "web", 0, "") for i in range(40)]
    rows = {r.doc_id: r for r in quality.judged(quality.measured(odd_docs.union(spark.createDataFrame(junk + clean, SCHEMA)))).collect()}
    assert not any(rows[d[0]].kept for d in junk) and all(rows[d[0]].kept for d in clean)
    assert rows[4].n_words == 0 and rows[4].base_failed
    twice = spark.createDataFrame([(1, "a b c d e f g h x a b c d e f g h i", None, None, 0, "")], SCHEMA)
    assert quality.measured(twice).first().n_repeat_words == 16


def test_best_fit_and_lossless_packing(odd_docs):
    assert packing.best_fit([3, 7, 5, 5], 10) == [[1, 0], [2, 3]]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    found: dict[int, list] = {}
    for row in packing.packed_sequences(odd_docs, ranks, 256).collect():
        assert len(row["ids"]) == 256
        for k, (doc_id, at) in enumerate(zip(row.doc_ids, row.offsets, strict=True)):
            start, end = row.segments[k : k + 2]
            assert row.positions[start:end] == list(range(end - start))
            found.setdefault(doc_id, []).append((at, row["ids"][start:end]))
    encoder = packing._encoder(ranks)
    for doc_id, text in texts_of(odd_docs):
        if doc_id and text:  # row 0 stands twice in the table
            assert encoder.decode([i for _, ids in sorted(found[doc_id]) for i in ids]) == text


def test_language_on_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = language.language_predictions(spark, sf001).join(docs, "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.93 * len(rows)
    assert all(language.LanguageModel({"en": b"text"}).classify(t) == ("und", 0.0, False) for t in ("123 !", "½ ²", "Ⅷ", "", None))


def test_toxicity_on_texts_it_has_not_seen():
    def text(seed, bad):
        words = prose(seed, 80).split()
        for i in range(0, 80, 16) if bad else ():
            words[i] = ("nastyword", "vilephrase", "rottenslur")[(seed + i) % 3]
        return " ".join(words)

    model = toxicity.fit([text(i, True) for i in range(200)], [text(1_000 + i, False) for i in range(400)])
    right = [(model.score(text(5_000 + i, i % 2 == 0)) >= 0.5) == (i % 2 == 0) for i in range(200)]
    assert sum(right) > 180
    assert model.score(None) < 0.5 and toxicity.fit([], ["a"]).score("b") < 0.5


def test_labeller_accuracy_is_recovered():
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.8
    right = np.array([0.95, 0.8, 0.7])
    votes = np.where(rng.random((20_000, 3)) < right, truth[:, None], ~truth[:, None]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    _, rates = weak_labels.posteriors(patterns, counts.astype(float), 300)
    assert np.abs(rates[1] - right).max() < 0.08
