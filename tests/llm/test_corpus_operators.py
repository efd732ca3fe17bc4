"""The corpus operators against plain versions on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from listingflow.llm import language, vector_duplicates
from listingflow.llm.components import connected_components
from listingflow.llm.language import identify_language, learn_profiles
from listingflow.llm.mixing import mix_domains, train_domains
from listingflow.llm.near_duplicates import _links_in_block, near_duplicates, without_near_duplicates
from listingflow.llm.packing import TOKENIZER_FILE, WordTokenizer, pack_documents, plan_fillings
from listingflow.llm.quality import score_quality, train_quality
from listingflow.llm.repeats import find_repeats
from listingflow.llm.run_index import matching_statistics
from listingflow.llm.secret_scan import find_secrets, redact_secrets
from listingflow.llm.tables import saved
from listingflow.llm.top_k import top_k
from listingflow.llm.url_filter import POLICY, filter_urls
from listingflow.llm.vector_duplicates import link_vectors

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Made-up words in sentences."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(("ka", "to", "mi", "ru", "sel")) for _ in range(draw.randint(1, 4)))
                    for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Texts with copies, near copies, a repeated row, NULLs, no words and one long text."""
    base = prose(1, 120)
    near = base.replace(base.split()[60], "changed", 1)
    rows = [(1, base, "xx", "a", 5), (2, near, "xx", "b", 5), (3, base.upper(), None, None, None),
            (3, base.upper(), None, None, None), (4, None, "xx", "a", None), (5, "", "yy", "a", 0),
            (6, " \n\t", "yy", "a", 3), (7, "only four words here", "yy", "a", 1), (None, base, "xx", "c", 9),
            (8, prose(2, 150), "yy", "a", 1), (9, prose(3, 30_000), "yy", "a", 1),
            (10, prose(4, 90) + " " + base, "xx", "b", 1), (11, "la la " * 400, "xx", "a", 1)]
    return spark.createDataFrame(rows, DOCUMENTS)


def test_near_duplicates_equal_all_pairs(spark, documents):
    sets = {}
    for row in documents.collect():
        words = (row.text or "").encode().lower().split()
        sets.setdefault(row.doc_id, {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = {i: i for i in sets if i is not None}
    for _ in sets:
        for a in group:
            for b in group:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = near_duplicates(documents).collect()
    assert len(found) == 13
    for row in found:
        assert row.n_shingles == len(sets[row.doc_id])
        assert row.component_id == group.get(row.doc_id, 1)
        assert row.kept == (row.doc_id == row.component_id)


def test_links_join_components_in_any_order_of_rows():
    """Components a, b and c hang together by one link from a to b and one from c to b."""
    ab, bc = prose(20, 100), prose(21, 100)
    rows = [("a", ab), ("c", bc), ("b", ab + " more"), ("b", bc + " more"), ("c", prose(22, 100)),
            ("a", prose(23, 100)), ("a", prose(24, 100))]
    block = pd.DataFrame([(bytes([i]), *row) for i, row in enumerate(rows)], columns=["set_id", "component", "text"])
    for order in [block, *(block.sample(frac=1, random_state=seed) for seed in range(30))]:
        found = {frozenset(link) for link in _links_in_block(order).itertuples(index=False, name=None)}
        assert found == {frozenset({b"\0", b"\2"}), frozenset({b"\1", b"\3"})}


def test_dedup_keeps_whole_rows_and_texts_without_words(documents):
    kept = without_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 7, 8, 9, 10, 11]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    assert len(roots) == 43 and len({roots[i] for i in range(41)}) == 1 and roots[100] == roots[101] != roots[0]


def test_secret_spans_and_owners(spark):
    """The credentials are made up for the test."""
    loose = "Zk3" + "aB9xQ2" * 5
    texts = ["é password = 'abc123x' and token:short, secret=token:abcdefgh", "AKIA" + "B7" * 9 + " " + "0a" * 14,
             f"see {loose}", None, "", "API_KEY: QWERTY123"]
    rows = [(i, t, "en", f"s{i}", 1) for i, t in enumerate(texts)]
    rows += [(10 + i, "password=example99", "en", f"s{i}", 1) for i in range(4)]
    df = spark.createDataFrame(rows, DOCUMENTS)
    found = {r.doc_id: [(s.kind, s.start, s.end, s.live) for s in r.secrets] for r in find_secrets(df).collect()}
    pattern = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for i, text in enumerate(texts):
        expected = [m.span() for m in pattern.finditer(text or "") if len(m[2]) >= 6]
        assert [s[1:3] for s in found[i] if s[0] == "assign"] == expected
    assert [s[0] for s in found[1]] == ["access", "hex"]
    assert found[2] == [("loose", 4, 4 + len(loose), True)]
    assert found[3] == found[4] == []
    assert not found[10][0][3] and found[5][0][3]
    clean = {r.doc_id: r.text for r in redact_secrets(df).collect()}
    assert clean[2] == "see [secret]" and clean[3] is None and clean[12] == "[secret]"


def test_secret_in_many_repositories_of_one_owner_is_an_example(spark):
    """The credentials are made up for the test."""
    loose = "Zk3" + "aB9xQ2" * 5
    rows = [(i, f"password=example99 {loose}", f"l{i}", "one", 1) for i in range(4)]
    rows += [(10 + i, "password=other7777", f"l{i}", "one", 1) for i in range(3)]
    found = {r.doc_id: [(s.kind, s.live) for s in r.secrets]
             for r in find_secrets(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert found == {i: [("assign", i >= 10)] for i, *_ in rows}


def test_packing_is_gapless_and_fills_sequences(spark, documents):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer, pieces = Tokenizer.from_file(path), pack_documents(documents, path).collect()
    ids = {}
    for p in sorted(pieces, key=lambda p: p.piece):
        ids.setdefault((p.doc_id, p.ids_crc32 if p.doc_id == 3 else 0), []).extend(p.ids)
    for row in documents.where("doc_id != 3").collect():
        assert ids[row.doc_id, 0] == tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0]
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) == -(-sum(p.length for p in pieces) // 2048)


def test_a_word_is_encoded_once_whatever_marks_follow():
    tokenizer = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer.encode_batch(pa.array(["river, river", "the river. river!", None]))
    assert tokenizer.known.keys() - {""} == {"river", "the", ",", ".", "!"}


def test_ids_of_remembered_words_equal_those_of_whole_texts():
    """Made-up texts of letters, marks, accents apart from their letters, special tokens and odd spaces."""
    parts = ["a", "B", "word", "É", "T\u0308", "\u0301", "\u0338", "İ", "漢", "²", "7", "'s", "'", ".", ",", "=", "%%", "_",
             "<|endoftext|>", "<|ENDOFTEXT|>", "<|", ">", " ", " ", "\n", "\x0b", "\x1c", "\x85", "\u3000", "\0"]
    draw = random.Random(6)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(3000)]
    tokenizer = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    expected = [np.array(code.ids, "<u4").tobytes()
                for code in tokenizer.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert tokenizer.encode_batch(pa.array(texts)) == expected


def test_tables_between_steps_are_compressed_well(spark, tmp_path):
    texts = spark.createDataFrame([(i, prose(200 + i, 2000)) for i in range(20)], "doc_id long, text string").coalesce(1)
    texts.write.parquet(str(tmp_path / "plain"), compression="snappy")

    def size(files):
        return sum(os.path.getsize(f.removeprefix("file://")) for f in files)

    table = saved(texts, "texts")
    assert size(table.inputFiles()) < 0.8 * size(spark.read.parquet(str(tmp_path / "plain")).inputFiles())
    assert sorted(table.collect()) == sorted(texts.collect())


def test_plan_uses_every_piece_once():
    counts = np.bincount(np.random.default_rng(3).integers(1, 65, 500), minlength=65)
    used = np.zeros(65, int)
    for filling, times in plan_fillings(counts):
        assert sum(filling) <= 64
        for length in filling:
            used[length] += times
    assert (used == counts).all()


def test_matching_statistics_equal_all_pairs():
    draw = random.Random(5)
    for letters in ["abc"] * 40 + ["a\0\x01"] * 40:
        base = "".join(draw.choice(letters) for _ in range(30))
        parts = [(base[draw.randint(0, 20):] + draw.choice(letters)).encode() for _ in range(4)]
        places = [(k, i) for k, p in enumerate(parts) for i in range(len(p) + 1)]
        expected = [max(len(os.path.commonprefix([parts[k][i:], parts[q][j:]]))
                        for q, j in places if (q, j) != (k, i)) for k, i in places]
        assert matching_statistics(parts).tolist() == expected


def test_repeats_of_planted_passages_and_zero_characters(spark):
    """Passages of 300 to 600 bytes planted in made-up texts, some with zero characters at their ends."""
    rows = []
    for i in range(24):
        passage = prose(50 + i // 2, 200)[:300 + 25 * (i // 2)]
        edge = "\0" * (i % 5)
        rows.append((i, prose(80 + i, 60) + edge + passage + edge + ("" if i % 3 else prose(110 + i, 20)), "xx", "a", 1))
    test_repeats_equal_a_count_of_all_strings(spark.createDataFrame(rows, DOCUMENTS))


def test_repeats_equal_a_count_of_all_strings(documents):
    texts = [(r.doc_id, (r.text or "").encode()) for r in documents.collect()]
    seen = {}
    for _, t in texts:
        for i in range(len(t) - 399):
            seen[t[i:i + 400]] = seen.get(t[i:i + 400], 0) + 1
    expected = []
    for doc_id, t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 399):
            if seen[t[i:i + 400]] > 1:
                gone[i:i + 400] = True
        expected.append((str(doc_id), len(t), int(gone.sum()),
                         hashlib.sha256(np.frombuffer(t, np.uint8)[~gone].tobytes()).hexdigest()))
    found = find_repeats(documents).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.kept_sha256) for r in found) == sorted(expected)


def test_top_k_with_ties_and_repeated_rows(spark):
    draw = random.Random(2)
    rows = [(i, [draw.randint(-9, 9) for _ in range(12)]) for i in range(200)]
    rows += [(200, rows[3][1]), (200, rows[3][1]), (None, rows[3][1])]
    df = spark.createDataFrame(rows, "vec_id long, values array<long>")
    found = {}
    for r in top_k(df, df.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    vectors = {i: v for i, v in rows if i is not None}
    for q in (0, 50, 100, 150, 200):
        scores = [(-sum(a * b for a, b in zip(vectors[q], v, strict=True)), i) for i, v in vectors.items() if i != q]
        assert found[q] == [(i, -s) for s, i in sorted(scores)[:5]]


def test_vector_links_equal_all_pairs(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(12, 16))
    rows = [(i, (base[i % 12] + draw.normal(size=16) * 0.08 * (i % 3)).tolist()) for i in range(150)]
    rows += [(500, rows[0][1]), (501, None), (502, [0.0] * 16), (503, [float("nan")] * 16), (504, [])]
    found = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    whole = [(i, np.array(v)) for i, v in rows if i <= 500]
    matrix = np.array([v / np.linalg.norm(v) for _, v in whole])
    links = matrix @ matrix.T >= 0.95
    for (i, _), own in zip(whole, links, strict=True):
        assert found[i].n_links == own.sum() - 1
    for i in range(501, 505):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)


def test_vector_links_of_many_lists(spark, monkeypatch):
    """Lists of two levels: at least nine in ten links are found, and groups follow from the links."""
    monkeypatch.setattr(vector_duplicates, "VECTORS_PER_LIST", 10)
    monkeypatch.setattr(vector_duplicates, "LEVEL_CENTRES", 8)
    draw = np.random.default_rng(9)
    base = draw.normal(size=(150, 24))
    matrix = base[np.arange(600) % 150] + draw.normal(size=(600, 24)) * 0.1
    found = link_vectors(spark.createDataFrame(list(enumerate(matrix.tolist())), "vec_id long, embedding array<double>"))
    found = {row.vec_id: row for row in found.collect()}
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    links = (matrix @ matrix.T >= 0.95).sum(axis=1) - 1
    own = np.array([found[i].n_links for i in range(600)])
    assert (own <= links).all() and own.sum() >= 0.9 * links.sum() > 0
    assert all(found[i].component_id <= i and found[i].component_id % 150 == i % 150 for i in range(600))
    assert sum(row.kept for row in found.values()) < 200


def test_url_rules(spark):
    urls = ["http://Sub.Example.NET/en/x?q", "http://example.net/fr/", "https://a.example.com/de/1#t", "x", None,
            "http://my.org/fr/", "http://myexample.com/de/", "http://example.net", "a://b://c.net/x"]
    df = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = [(r.rule, r.verdict) for r in filter_urls(df, POLICY).orderBy("page_id").collect()]
    assert found == [("example.net/en/", "allow"), ("net/", "block"), ("example.com/de/", "block"), (None, "allow"),
                     (None, "allow"), ("org/fr/", "allow"), (None, "allow"), (None, "allow"), (None, "allow")]


def test_language_of_held_out_and_odd_texts(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    profiles = learn_profiles(docs.where("doc_id % 2 = 0"))
    found = identify_language(docs.where("doc_id % 2 = 1"), profiles)
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = spark.createDataFrame([(1, None), (2, "12 ?"), (3, "")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in identify_language(odd, profiles).collect()} == {("und", 0.0)}


def test_quality_of_held_out_texts(spark, mid_dir):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = train_quality(docs, labels.where("doc_id % 3 != 0"))
    found = score_quality(docs.join(labels.where("doc_id % 3 = 0"), "doc_id"), model)
    assert found.where("quality = predicted").count() >= 0.93 * found.count()
    assert 0 <= score_quality(docs.limit(1).selectExpr("cast(null as string) text"), model).first().score <= 1


def test_mixing_meets_its_targets(spark, mid_dir):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    mixed = mix_domains(docs, train_domains(docs, labels))
    total, clean = mixed.selectExpr("sum(tokens * rate)", "sum(tokens * rate * clean)").first()
    assert clean / total > 0.95
    assert mixed.where("rate < 0 OR copies < 0").count() == 0


def mix_known(spark, clean: int, poor: int, toxic: int):
    """Mix one-word documents whose only word names their domain."""
    class Known:
        def posteriors(self, texts):
            chances = {"clean": (0.998, 0.001, 0.001), "poor": (0.02, 0.97, 0.01), "toxic": (0.01, 0.01, 0.98)}
            return np.ones(len(texts), int), np.array([chances[text] for text in texts]).reshape(-1, 3)

    texts = ["clean"] * clean + ["poor"] * poor + ["toxic"] * toxic
    return mix_domains(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), Known())


def test_mixing_drops_rare_toxic_text(spark, caplog):
    rows = mix_known(spark, 968, 30, 2).groupBy("text").agg({"rate": "max", "copies": "sum"}).collect()
    rates = {r["text"]: r["max(rate)"] for r in rows}
    assert rates["toxic"] < 0.01
    assert abs(rates["clean"] - 1) < 0.05 and abs(rates["poor"] - 1) < 0.05
    copies = {r["text"]: r["sum(copies)"] for r in rows}
    assert copies["clean"] == 968 and copies["toxic"] == 0
    assert copies["poor"] in (29, 30)  # drawn from a rate just below one
    assert "out of reach" not in caplog.text


def test_mixing_reports_targets_out_of_reach(spark, caplog):
    assert {row.copies for row in mix_known(spark, 50, 0, 0).collect()} == {1}
    assert "out of reach" in caplog.text


def test_copies_meet_the_targets_too(spark):
    """Far too much poor text: what is drawn keeps the target shares, not only the expectation."""
    rows = {r["text"]: r["n"] for r in mix_known(spark, 20_000, 9_000, 500).groupBy("text").agg(
        F.sum("copies").alias("n")).collect()}
    assert rows["clean"] == 20_000 and rows["toxic"] == 0
    assert abs(rows["poor"] * 0.97 / (20_000 / 0.97 * 0.03) - 1) < 0.15


def test_mixing_without_labels_and_clashing_columns(spark, documents):
    clashing = documents.selectExpr("*", "'mine' AS tokens", "'mine' AS rate", "'mine' AS score", "'mine' AS _draw")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    mixed = mix_domains(clashing.select("doc_id", "text"), train_domains(clashing, none))
    assert mixed.count() == documents.count()
    for stage in (corpus_pipeline.keep_known_languages(spark, clashing, ""),):
        assert stage.columns == clashing.columns
        assert {tuple(row) for row in stage.select("tokens", "rate", "score", "_draw").collect()} == {("mine",) * 4}


def test_long_texts_are_cut_between_words(monkeypatch):
    text = prose(5, 400) + " " + "x" * 90
    whole = dict(zip(*map(np.ndarray.tolist, language.count_ngrams(text)), strict=True))
    monkeypatch.setattr(language, "SLICE_CHARS", 50)
    assert dict(zip(*map(np.ndarray.tolist, language.count_ngrams(text)), strict=True)) == whole


def test_short_texts_are_counted_together(monkeypatch):
    """Counts add up as those of single texts do, in few pieces."""
    texts = [None, "", "12 .", "Å", "ΟΔΟΣ", "'Α", "e\u0301 \ud800x", "İ 中文", *(prose(i, 30) for i in range(40))]
    want = Counter()
    for text in texts:
        want.update(dict(zip(*map(np.ndarray.tolist, language.count_ngrams(text)), strict=True)))
    pieces, count = [], language._count_piece
    monkeypatch.setattr(language, "_count_piece", lambda piece: pieces.append(piece) or count(piece))
    assert dict(zip(*map(np.ndarray.tolist, language._count_together(texts)), strict=True)) == want
    assert len(pieces) == 1
    monkeypatch.setattr(language, "SLICE_CHARS", 500)
    assert dict(zip(*map(np.ndarray.tolist, language._count_together(texts)), strict=True)) == want
    assert 1 < len(pieces) - 1 < len(texts)


def test_languages_by_places_in_the_profiles():
    """The cost of a language is how far its n-grams are out of place, on average."""
    profiles = {"b": np.array([ord("y"), ord("x")]), "a": np.array([ord("x")]), "c": np.array([ord("q")])}
    known = language._Profiles(profiles)
    grams, counts = language.count_ngrams("xxy")
    own = sorted(grams.tolist(), key=lambda gram: (-counts[grams.tolist().index(gram)], gram))
    costs = {name: sum(abs(list(profile).index(gram) - place) if gram in profile else language.PROFILE_SIZE
                       for place, gram in enumerate(own)) / len(own) for name, profile in profiles.items()}
    least = min(sorted(costs), key=costs.get)
    assert known.best("xxy") == (least, 1 - costs[least] / language.PROFILE_SIZE)
    assert known.best("z") == ("a", 0.0)
    assert known.best("1 2") == known.best(None) == language._Profiles({}).best("x") == (language.UNKNOWN, 0.0)


def test_empty_tables(spark, documents):
    none = documents.where("false")
    for result in (near_duplicates(none), find_secrets(none), find_repeats(none),
                   identify_language(none, learn_profiles(none)),
                   pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)),
                   link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))):
        assert result.count() == 0
