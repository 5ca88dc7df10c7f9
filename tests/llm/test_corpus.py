"""Corpus operators on small tables built here, against plain Python versions.

All texts, addresses, keys and people in this file are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinicflow.llm import (fingerprints, huffman, language, near_copies, nearest, packing, pieces,
                            secrets, surrogates, token_files, tokens, url_filter)
from clinicflow.llm.jobs import tokenizer_file
from clinicflow.llm.scratch import Scratch
from clinicflow.llm.tokens import read_tokenizer, text_encoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, ids string"
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "re") for b in ("ta", "so", "vi", "du", "pe")]


def _text(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    base = _text(1, 200).split()
    rows = [(i, " ".join(base[:i] + ["changed"] + base[i + 1:])) for i in range(0, 40, 4)]
    rows += [(100 + i, _text(i, 3 + 7 * i)) for i in range(20)]
    rows += [(200, None), (201, ""), (202, " \t "), (203, "one"), (204, "one"), (205, _text(5, 9000)),
             (206, "ünï 漢字 😀 " * 40), (None, _text(1, 200)), (100, _text(0, 3))]
    return spark.createDataFrame([(i, t, "en", "s", None, "clash") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _tokenizer(name):
    return read_tokenizer(tokenizer_file(name))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_encode_like_the_tokenizer_itself(name):
    from tokenizers import Tokenizer

    encoder = text_encoder(_tokenizer(name))
    parts = ["a", "The", " ", "  ", "\n", "\t", " ", "'s", "é", "é", "漢", "12", ".", "\x1c",
             "<|endoftext|>", "<|startoftext|>", "<|", "Σ", "　"]
    texts = ["".join(random.Random(i).choices(parts, k=i % 12)) for i in range(3000)]
    whole = Tokenizer.from_file(tokenizer_file(name)).encode_batch(texts, add_special_tokens=False)
    got = encoder.encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == [e.ids for e in whole]


def _encoder_with_record(monkeypatch):
    """An encoder, and the list of all words that it has the tokenizer encode."""
    encoder, learned = tokens.TextEncoder(_tokenizer("byte_bpe_50k.json")), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words, n: (learned.extend(words), learn(words, n)))
    return encoder, learned


def test_a_word_is_encoded_once_whatever_mark_follows(monkeypatch):
    encoder, learned = _encoder_with_record(monkeypatch)
    encoder.encode([" thing, thing; thing. thing! thing"])
    assert sorted(learned) == sorted([" thing", ",", ";", ".", "!"])


def test_words_in_use_stay_in_a_bounded_memory(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    encoder, learned = _encoder_with_record(monkeypatch)
    for at in range(0, 2000, 20):
        encoder.encode(["".join(f" w{at + k}" for k in range(20)) + " common"])
        assert len(encoder.known) + len(encoder.older) <= 2 * (50 + 21)
    assert learned.count(" common") == 1


def test_huffman_round_trip():
    ids = np.random.default_rng(1).zipf(1.3, 5000) % 3000
    lengths = huffman.code_lengths(np.bincount(ids))
    for n in (0, 1, 127, 128, 129, 5000):
        payload, offsets = huffman.Coder(lengths).encode(ids[:n])
        assert (huffman.Decoder(lengths).decode(payload, offsets, n) == ids[:n]).all()


def test_token_files_return_every_document(spark, docs, nothing):
    tokenizer = _tokenizer("byte_bpe_50k.json")
    for table in (docs, nothing):
        path = Scratch(spark, "test").path("files")
        token_files.write_token_files(table, path, tokenizer)
        got = token_files.read_token_files(spark, path).orderBy("start").collect()
        encoder, start = text_encoder(tokenizer), 0
        want = Counter((r.doc_id, encoder.encode([r.text])[0] + b"\0" * 4) for r in table.collect())
        assert Counter((r.doc_id, bytes(r.ids)) for r in got) == want
        for row in got:
            assert row.start == start
            start += row.n_tokens


def test_packing_is_gapless_and_tight(docs, nothing):
    tokenizer = _tokenizer("word_bpe_49k.json")
    assert packing.pack_documents(nothing, tokenizer).count() == 0
    rows = packing.pack_documents(docs, tokenizer, size=512).collect()
    ends = Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends[row.sequence_id] and len(row.ids) == 4 * row.length
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 512
    assert len(ends) <= _first_fit(sorted((r.length for r in rows), reverse=True), 512)


def _first_fit(lengths, size):
    """Sequences that plain first-fit packing of falling lengths needs."""
    gaps = []
    for length in lengths:
        at = next((i for i, gap in enumerate(gaps) if gap >= length), None)
        if at is None:
            gaps.append(size - length)
        else:
            gaps[at] -= length
    return len(gaps)


def test_pieces_cut_from_full_sequences_are_packed_without_a_gap():
    lengths, random_ = [], random.Random(4)
    for _ in range(3000):
        cuts = sorted(random_.sample(range(1, 512), random_.randint(1, 6)))
        lengths += np.diff([0, *cuts, 512]).tolist()
    patterns = packing.plan(Counter(lengths), 512)
    used = Counter()
    for pattern, times in patterns:
        assert sum(pattern) <= 512
        for length in pattern:
            used[length] += times
    assert used == Counter(lengths)
    assert sum(times for _, times in patterns) <= 3000 * 1.002


def test_near_copies_match_brute_force(docs, nothing, monkeypatch):
    assert near_copies.near_copies(nothing).count() == 0

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {r.doc_id: shingles(r.text) for r in docs.where("doc_id is not null").collect()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    for limit in (near_copies.NODE_DOCUMENTS, 3):  # with 3, nodes branch and are cut into parts
        monkeypatch.setattr(near_copies, "NODE_DOCUMENTS", limit)
        rows = near_copies.near_copies(docs).collect()
        assert len(rows) == docs.count()
        for r in rows:
            if r.doc_id is None:
                assert r.kept and r.component_id is None
            else:
                assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group[r.doc_id])


def test_near_copies_meet_even_if_all_their_nodes_are_large(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "NODE_DOCUMENTS", 5)
    rows = []  # pairs that differ in four tokens and share the others with all documents
    for first in range(2, near_copies.SIGNATURE - 3, 4):
        for own in (2 * first, 2 * first + 1):
            rows.append((own, [f"{own}" if first <= i < first + 4 else "common"
                               for i in range(near_copies.SIGNATURE)]))
    tokens = spark.createDataFrame(rows, "id long, signature array<string>")
    nodes = near_copies._small_nodes(tokens, Scratch(spark, "test"))
    one = nodes.where("id % 2 = 0")
    other = nodes.where("id % 2 = 1").select("node", "part", (F.col("id") - 1).alias("id"))
    met = one.join(other, ["node", "part", "id"]).select("id").distinct().collect()
    assert {r.id for r in met} == {own for own, _ in rows if own % 2 == 0}


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "QUERIES", 4)
    monkeypatch.setattr(nearest, "VECTORS", 50)
    values = np.random.default_rng(3).normal(size=(200, 6)).round(1)
    values[50:90] = values[50]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(500, None), (501, [None] * 6), (502, [float("nan")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest.nearest_by_inner_product(table, F.col("vec_id") % 10 == 0, k=3)
    whole, want = np.floor(values * 256), set()
    for q in range(0, 200, 10):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(200), -scores)) if i != q][:3]
        want |= {(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)}
    assert set(map(tuple, got.collect())) == want
    assert nearest.nearest_by_inner_product(table.limit(0), F.lit(True)).count() == 0


def test_repeated_rows_are_one_vector_in_the_search(spark):
    rows = [(i, [float(i), 1.0]) for i in range(8)]
    table = spark.createDataFrame(rows + rows[:1] * 9 + rows[6:] * 3,
                                  "vec_id long, embedding array<double>")
    got = nearest.nearest_by_inner_product(table, F.col("vec_id").isin(0, 7), k=3, scale=1)
    assert sorted(map(tuple, got.collect())) == [
        (0, 1, 1, 1), (0, 2, 2, 1), (0, 3, 3, 1), (7, 1, 6, 43), (7, 2, 5, 36), (7, 3, 4, 29)]


def test_urls_follow_the_longest_rule_then_the_list(spark):
    rules = [url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "a.com", "/en/")]
    urls = {"http://X.A.com/en/1": ("a.com/en/", "block"), "http://a.com/fr": ("com/", "allow"),
            "http://ba.com/en/": ("com/", "allow"), "http://a.com": (None, "allow"),
            "https://www.bad.org/x/": (None, "block"), "no address": (None, "allow"),
            None: (None, "allow")}
    pages = spark.createDataFrame([(u, "old") for u in urls] * 2, "url string, verdict string")
    listed = spark.createDataFrame([("=bad.org/x",), (None,)], "key string")
    rows = url_filter.judge_urls(pages, rules, listed).collect()
    assert len(rows) == 14 and all((r.rule, r.verdict) == urls[r.url] for r in rows)
    assert url_filter.judge_urls(pages.limit(0), rules, listed.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark, docs, nothing):
    other = [w[::-1] for w in WORDS]
    rows = [(_text(i, 60), "a") for i in range(9)]
    rows += [(" ".join(random.Random(i).choices(other, k=60)), "b") for i in range(9)]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    got = language.identify_languages(docs, labelled, ["doc_id", "text"]).collect()
    assert len(got) == docs.count()
    for r in got:
        assert 0 <= r.score <= 1
        if not any(c.isalpha() for c in r.text or ""):
            assert r.lang_pred == "und"
        elif r.doc_id in (102, 105, 110, 205):
            assert r.lang_pred == "a"
    unlabelled = language.identify_languages(docs, nothing.select("text", "lang"), ["doc_id"])
    assert {r.lang_pred for r in unlabelled.collect()} == {"und"}


def test_languages_are_sampled_from_long_documents_and_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_DOCUMENTS", 5)
    rows = [(_text(i, 20), "copied") for i in range(20)] * 10 + [(_text(99, 9000), "long")]
    samples, _ = language.sample_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert len(set(samples["copied"].split("\n"))) == 5
    assert len(samples["long"]) == language.SAMPLE_DOCUMENT_CHARS


def test_texts_in_an_unlabelled_language_go(spark, data_dir):
    import corpus_pipeline

    given = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select(
        "doc_id", "text", "lang")
    foreign = ["Huomenna lähdemme aikaisin järven rannalle, koska sää on kaunis.",
               "Jutro rano pojedziemy nad jezioro, bo pogoda jest piękna, a dzieci chcą się kąpać."]
    short = ["Thanks", "Merci"]
    added = spark.createDataFrame([(-1 - i, x, None) for i, x in enumerate(foreign + short)],
                                  given.schema)
    kept = corpus_pipeline.keep_known_languages(spark, given.union(added), "")
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert {i for i in ids if i < 0} == {-3, -4}
    assert len(ids) - 2 >= 0.99 * given.count()


def test_secrets_are_found_and_only_live_ones_masked(spark):
    copied = "token = 'example123'"
    texts = [("a", copied), ("b", copied), ("c", copied), ("a", "é😀 Password: 'hunter22' end"),
             ("a", "x AKIA" + "B7" * 9 + " " + "ab12" * 8), ("b", "secret=abc"), (None, None)]
    docs = spark.createDataFrame([(i, t, s) for i, (s, t) in enumerate(texts)],
                                 "doc_id long, text string, source string")
    rows = {r.doc_id: r for r in secrets.span_report(secrets.find_secrets(docs)).collect()}
    assert [rows[i].spans for i in range(7)] == [
        *["assign:0:19"] * 3, "assign:3:22", "access:2:24,hex:25:57", "", ""]
    masked = {r.doc_id: r.text for r in secrets.mask_live_secrets(docs).collect()}
    assert [masked[i] for i in range(7)] == [
        copied, copied, copied, "é😀 [secret]' end", "x [secret] [secret]", "secret=abc", None]


def test_a_secret_is_judged_by_its_owners_however_often_it_is_repeated(spark):
    # Made-up keys of one source, of two, of one with a few copies elsewhere, and of many.
    keys = {"ghp_" + "a" * 20: ["s0"], "ghp_" + "b" * 20: ["s0", "s1"],
            "ghp_" + "c" * 20: ["s0"] * 37 + ["s1", "s2", "s3"], "ghp_" + "d" * 20: ["s0", "s1", "s2"]}
    rows = [(key, owners[i % len(owners)]) for key, owners in keys.items() for i in range(120)]
    docs = spark.createDataFrame([(i, f"page {i} {key}", owner) for i, (key, owner) in enumerate(rows)],
                                 "doc_id long, text string, source string")
    spans = {r.doc_id: r.spans for r in secrets.span_report(secrets.find_secrets(docs)).collect()}
    assert all(spans[i].startswith("service:") == ("d" * 20 not in key) for i, (key, _) in enumerate(rows))
    masked = secrets.mask_live_secrets(docs).collect()
    assert all(("[secret]" in r.text) == (r.doc_id < 360) for r in masked)


def test_ordinary_words_are_listed_but_not_masked(spark):
    prose = ["The secret: patience and time.", "Token = Friendship, they said. Secret: JavaScript!"]
    made_up = ["password: hunter22", "secret=aBcDeFgHiJ", "token: " + "qwertyuiop" * 2]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(prose + made_up)],
                                 "doc_id long, text string, source string")
    found = {r.doc_id: r.n_assign for r in secrets.span_report(secrets.find_secrets(docs)).collect()}
    assert found == {0: 1, 1: 2, 2: 1, 3: 1, 4: 1}
    masked = {r.doc_id: r.text for r in secrets.mask_live_secrets(docs).collect()}
    assert [masked[i] for i in range(5)] == prose + ["[secret]"] * 3


def test_surrogates_are_consistent_and_keep_the_format(spark):
    texts = ["Mr. John Smith, a.b@mail.org, +1 (743) 555-3824", "Mrs. Smith 4111 1111 1111 1111 10.1.2.3",
             "a.b@mail.org and 123-45-6789", "plain 12 text", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert [got[i].n_replaced for i in range(6)] == [4, 3, 2, 0, 0, 0]
    assert [got[i].text for i in (3, 4, 5)] == texts[3:]
    first = re.fullmatch(r"Mr\. [A-Z][a-z]{3} ([A-Z][a-z]{4}), (\S+@\S+), \+1 \(\d{3}\) \d{3}-\d{4}",
                         got[0].text)
    second = re.fullmatch(r"Mrs\. (\w+) ([\d ]{19}) (\d+\.){3}\d+", got[1].text)
    assert first[1] == second[1] != "Smith" and got[2].text.startswith(first[2] + " and ")
    digits = [int(d) for d in second[2].replace(" ", "")][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_phone_numbers_in_groups_of_any_size_are_replaced_whole(spark):
    phones = ["+49 30 12 34 56", "+34 91 23 45 67", "+33 6 12 34 56 78", "+49 30 12 34 56 78",
              "+61 2 9876 5432", "+49 89 1234-0", "+1 (743) 555-3824"]
    others = ["10.1.2.3", "4111 1111 1111 1111", "123-45-6789", "743-555-3824"]
    texts = [f"call {x} now" for x in phones] + [f"{p} {x}" for p in phones for x in others]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = docs.select("doc_id", F.regexp_extract_all(
        "text", F.lit(surrogates.PATTERN), F.lit(0)).alias("values")).collect()
    assert [r["values"] for r in sorted(found)] == [[x] for x in phones] + [
        [p, x] for p in phones for x in others]
    got = surrogates.replace_personal_data(docs, "key").collect()
    assert all(r.n_replaced == (1 if r.doc_id < len(phones) else 2) for r in got)
    assert not any(x in r.text for r in got for x in phones + others)


def test_whole_names_are_replaced_wherever_the_document_mentions_them(spark):
    texts = {"Mr John Fitzgerald Kennedy spoke": "John Fitzgerald Kennedy",
             "Dr Anne-Marie Smith left. Marie is out": "Anne Marie Smith Marie",
             "Smith met Mrs Anna Smith, then Smith said: Smithson": "Smith Anna Smith Smith",
             "Herr Prof. Dr. Jürgen von Weber, J. Weber": "Jürgen Weber Weber",
             "Ms J. O'Brien's car": "Brien", "Mr Smith Mrs Weber": "Smith Weber", "Smith and Kennedy without a title": ""}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    new = {}
    for i, (text, names) in enumerate(texts.items()):
        old, now = (re.findall(r"\w+|\W+", x) for x in (text, got[i].text))
        changed = [(a, b) for a, b in zip(old, now, strict=True) if a != b]
        assert " ".join(a for a, _ in changed) == names and got[i].n_replaced == len(changed)
        assert all(new.setdefault(a, b) == b for a, b in changed)


def test_names_of_any_alphabet_are_replaced_and_columns_kept(spark):
    names = ["Παπαδόπουλος", "Łukasiewicz", "Ñíguez", "Սարգսյան", "Çelik", "Li"]  # made-up people
    rows = [(i, f"Mr {name} was here.", "a", "b", "c") for i, name in enumerate(names)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, surrogates string, _new string, best string")
    out = surrogates.replace_personal_data(docs, "key")
    assert out.columns == [*docs.columns, "n_replaced"]
    for row in out.collect():
        assert names[row.doc_id] not in row.text and row.text.endswith(" was here.")
        assert (row.surrogates, row["_new"], row.best, row.n_replaced) == ("a", "b", "c", 1)
    none = surrogates.replace_personal_data(docs.where("doc_id < 0"), "key")
    assert none.collect() == []


def test_url_verdicts_keep_other_columns(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x", "clash", "k")] * 2,
                                  "page_id long, url string, best string, key string")
    listed = spark.createDataFrame([], "key string")
    out = url_filter.judge_urls(pages, [url_filter.Rule("block", "com", "/")], listed).collect()
    assert [(r.best, r.key, r.rule, r.verdict) for r in out] == [("clash", "k", "com/", "block")] * 2


def test_pieces_match_the_library_and_decode_back(docs):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    parts = ["a", "the", " ", "  ", "ing", "\n", "é", "漢", "😀", "<s>", "<0x41>", "0", "://", "--"]
    machine = pieces.PieceTransducer(pieces.read_pieces(path))
    for i in range(2000):
        text = "".join(random.Random(i).choices(parts, k=i % 14))
        ids = machine.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == model.encode(text)
        assert machine.decode(ids) == text
    coded = pieces.encode_and_decode(docs, pieces.read_pieces(path), ["text", "ids"])
    assert all((r.text or "") == r.decoded for r in coded.collect())


def test_fingerprints_estimate_containment_and_merge():
    long, other = _text(1, 4000), "".join(random.Random(2).choices("abcdefgh ", k=9000))
    half = long[: len(long) // 2]
    a, b, c = (fingerprints.hashes(x) for x in (long, half, other))
    assert fingerprints.containment(a, b) > 0.95 and fingerprints.containment(a, c) < 0.05
    merged = fingerprints.merge(fingerprints.to_text(b), fingerprints.to_text(c))
    assert fingerprints.containment(fingerprints.from_text(merged), c) == 1


def test_neighbours_wrap_around(docs, nothing):
    assert fingerprints.fingerprint_with_neighbours(nothing).count() == 0
    rows = fingerprints.fingerprint_with_neighbours(docs).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    alone = fingerprints.fingerprint_with_neighbours(docs.where("doc_id = 203")).collect()
    assert [r.near_next for r in alone] == [1.0]


def test_pipeline_keeps_clean_documents(spark, data_dir):
    import corpus_pipeline

    tables = os.path.join(data_dir, "odd")
    given = spark.read.parquet(f"{tables}/documents.parquet")
    packed = corpus_pipeline.run(spark, tables)
    kept = packed.select("doc_id").distinct().count()
    assert 0.85 * given.count() < kept <= given.count()
