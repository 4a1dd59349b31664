"""Corpus operators against brute-force versions, on small texts that hold odd cases."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripwire.llm import context_tree, credentials, decontamination, host_trust, jobs, near_duplicates
from tripwire.llm import quality_forest, repeated_lines, shared_passages, source_mixing, token_files
from tripwire.llm.components import connected_components
from tripwire.llm.words import find_words

SCHEMA = "doc_id long, text string, source string, row string, text_key string, block string, kept boolean"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def make_texts():
    """Random texts with shared passages, exact and near copies, odd white space, and empty ones."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]
    prose = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "\n", "\t ", " "]) for _ in range(n))
    passage, base = prose(70), prose(150)
    texts = [base, base + " end", base, None, "", " \n ", "one", "one", prose(3000)]
    texts += [prose(rng.randint(5, 80)) + " " + passage + prose(20) for _ in range(6)]
    texts += [prose(rng.randint(1, 200)) for _ in range(25)]
    return texts


@pytest.fixture(scope="module")
def texts():
    return make_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts, with a repeated row, a row without an id, and columns with clashing names."""
    rows = [(i, t, "abc"[i % 3] if i % 7 else None, "x", "y", "z", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, texts[0], "a", "x", "y", "z", True)], SCHEMA).repartition(5)


def test_shared_passages_match_brute_force(docs, texts):
    got = shared_passages.remove_shared_passages(docs).collect()
    assert len(got) == len(texts) + 2
    lowest = {}
    for i, text in enumerate(texts):
        w = words(text)
        for at in range(len(w) - 49):
            lowest.setdefault(tuple(w[at:at + 50]), i)
    for row in got:
        w = words(texts[row.doc_id or 0])
        gone = set()
        for at in range(len(w) - 49 if row.doc_id is not None else 0):
            if lowest[tuple(w[at:at + 50])] < row.doc_id:
                gone.update(range(at, at + 50))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
        assert row.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert sum(r.n_removed for r in got) > 400


def test_every_difference_is_in_the_cover():
    p = shared_passages.PERIOD
    assert {(a - b) % p for a in shared_passages.COVER for b in shared_passages.COVER} == set(range(p))


def test_line_runs_match_brute_force(spark):
    lines = ["a b", "c", "d e", "f", "g"]
    texts = ["\n".join(lines), "x\na b\n\nc\nd  e\ny", "a b\nc\nz", None, "\n".join(lines)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in repeated_lines.remove_repeated_lines(frame).collect()}
    assert [got[i].n_removed for i in range(5)] == [0, 3, 0, 0, 5]
    assert got[1].kept_text == "x\n\ny" and got[1].longest_run == 3
    assert got[2].kept_text == texts[2]


def test_texts_without_a_word_have_no_lines(spark):
    texts = ["a b", "", " \n\t", "a b", " \n\t"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_lines, r.n_removed, r.kept_text) for r in repeated_lines.remove_repeated_lines(frame).collect()}
    assert got == {0: (1, 0, "a b"), 1: (0, 0, ""), 2: (0, 0, " \n\t"), 3: (1, 1, ""), 4: (0, 0, " \n\t")}


def test_every_long_enough_run_goes(spark):
    """Against all runs of random lines, compared one by one; short whole copies go too."""
    rng = random.Random(5)
    pool = ["a", "b", "c d", "e f", "g h i", "j k l m n o"]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 9))) for _ in range(60)]
    frame = spark.createDataFrame([*enumerate(texts), (7, texts[7])], "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.kept_text for r in repeated_lines.remove_repeated_lines(frame).collect()}
    seen, wholes = set(), set()
    for i, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(lines[a:b])
                if run in seen and (b - a >= 3 or len(words(" ".join(run))) >= 5):
                    gone.update(range(a, b))
            seen.update(tuple(lines[a:b]) for b in range(a + 1, len(lines) + 1))
        if text in wholes:
            gone.update(range(len(lines)))
        wholes.add(text)
        assert got[i] == "\n".join(line for at, line in enumerate(lines) if at not in gone)


def test_near_duplicates_match_brute_force(docs, texts):
    got = near_duplicates.near_duplicate_classes(docs).collect()
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()) for w in map(words, texts)]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    assert {(r.doc_id, r.class_id) for r in got if r.doc_id is not None} == set(enumerate(root))
    links = {r.doc_id: r.n_links for r in got}
    assert (links[0], links[1], links[2], links[6], links[3]) == (2, 1, 2, 1, 0)


def test_tiles_find_links_between_chunks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 2)
    rng = random.Random(1)
    base = [str(rng.random()) for _ in range(100)]
    rows = [(i, " ".join([*base[:i], "new", *base[i + 1:]])) for i in range(0, 90, 10)]
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in got} == {0}
    assert {r.n_links for r in got} == {len(rows) - 1}


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 60).select(F.col("id").alias("u"), (F.col("id") - 1).alias("v"))
    got = connected_components(chain.union(spark.createDataFrame([(99, 98)], "u long, v long"))).collect()
    assert {r.node: r.root for r in got} | {0: 0, 98: 98} == {**{i: 0 for i in range(60)}, 98: 98, 99: 98}


def test_word_frequency_scores_match_brute_force(spark, texts):
    rows = [(i, t, i % 10 == 0) for i, t in enumerate(texts)]
    got = context_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
    assert len(got) == len(rows)
    seen = Counter(w for _, t, h in rows if not h for w in [*words(t), "\n"])
    total = sum(seen.values())
    for r in got:
        tokens = [*words(rows[r.doc_id][1]), "\n"]
        expected = sum(np.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in tokens)
        assert r.base_score == pytest.approx(expected) and r.n_known == sum(seen[w] > 0 for w in tokens)
        assert r.score < 0 and r.train_tokens == total


def coded_decisions(text):
    """Every decision of a text as its context (nearest byte first), the decided bits and the outcome."""
    data = b"\n" * 5 + b"".join(w + b" " for w in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())) + b"\n"
    for at in range(5, len(data)):
        bits = f"{data[at]:08b}"
        yield from ((tuple(data[at - 5:at][::-1]), bits[:i], int(bits[i])) for i in range(8))


def test_scores_match_a_tree_grown_decision_by_decision(spark, texts):
    rows = [(i, t, i % 4 == 0) for i, t in enumerate(texts[:8] + texts[9:20])]
    counts, longer = {}, {}
    for _, text, held in rows:
        for context, bits, outcome in () if held else coded_decisions(text):
            for depth in range(6):
                counts.setdefault((context[:depth], bits), [0, 0])[outcome] += 1
                if depth:
                    longer.setdefault((context[:depth - 1], bits), set()).add((context[:depth], bits))
    share, weighted = {}, {}
    for node in sorted(counts, key=lambda n: -len(n[0])):
        zeros, ones = counts[node]
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        below = sum(weighted[n] for n in longer.get(node, ()))
        share[node] = 1 if len(node[0]) == 5 else 1 / (1 + math.exp(min(below - own, 700)))
        weighted[node] = own if len(node[0]) == 5 else float(np.logaddexp(own, below)) - math.log(2)

    def log10(context, bits, outcome):
        chance = 0.5
        for node in ((context[:d], bits) for d in range(5, -1, -1)):
            if node in counts:
                chance = share[node] * (counts[node][outcome] + 0.5) / (sum(counts[node]) + 1) + (1 - share[node]) * chance
        return math.log10(chance)

    got = context_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
    for r in got:
        assert r.score == pytest.approx(sum(log10(*d) for d in coded_decisions(rows[r.doc_id][1])), rel=1e-5)


def test_model_beats_word_frequencies_on_held_out_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    held = jobs.language_model_scores(spark, folder).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]


def test_order_of_words_counts(spark):
    """Learned phrases score higher than their words in another order, whether texts are cut in stretches or not."""
    rows = [(i, "the cat sat on the mat and the dog lay by the door", False) for i in range(20)]
    rows += [(20, "the dog lay by the door", True), (21, "door dog by lay the the", True)]
    got = {r.doc_id: r for r in context_tree.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert got[20].base_score == pytest.approx(got[21].base_score)
    assert got[20].score > got[21].score + 3


def test_long_texts_are_coded_in_stretches(texts, monkeypatch):
    found = find_words(pa.array(texts), lower=True)
    (docs, pairs), = context_tree.coded_pairs(found)
    monkeypatch.setattr(context_tree, "STRETCH_BYTES", 7)
    parts = list(context_tree.coded_pairs(found))
    assert len(parts) > 1000
    assert np.array_equal(np.concatenate([d for d, _ in parts]), docs)
    assert np.array_equal(np.concatenate([p for _, p in parts]), pairs)


def test_offsets_survive_compression():
    rng = np.random.default_rng(0)
    for values in ([], [0], [5, 5, 5], np.cumsum(rng.integers(0, 3000, 5000)), [1, 10**9]):
        coded = token_files.EliasFano.encode(np.array(values, dtype=np.int64))
        assert coded.decode().tolist() == list(values)
        assert [coded.select(i) for i in range(0, len(values), 97)] == list(values)[::97]


def test_known_words_do_not_change_ids(monkeypatch):
    """Whether the words of earlier texts are known, or were forgotten."""
    monkeypatch.setattr(token_files, "MOST_KNOWN", 300)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    used = token_files.WordEncoder(path, 1)
    for text in make_texts():
        batch = pa.array([text, "one more"])
        ids, ends = used.ids(batch)
        plain = [[*used.encode([t or ""])[0], 1] for t in batch.to_pylist()]
        assert ids.tolist() == sum(plain, []) and ends.tolist() == [len(plain[0]), len(ids)]


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path, tokenizer = str(tmp_path / name), os.path.join(os.environ["TOKENIZER_DIR"], name)
        odd = [(100, "Don't <|endoftext|> STOP... İx ét́, 12a"), (101, "a'b,c;; ,x"),
               (102, "<|ENDOFTEXT|> <|EndOfText|> <|endoftext|>. A1B The END. Ab-Cd")]
        both = docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
        token_files.write_token_files(both, path, tokenizer, end_id=1)
        plain, at = Tokenizer.from_file(tokenizer), 0
        expected = {r.doc_id: [*plain.encode(r.text or "", add_special_tokens=False).ids, 1] for r in both.collect()}
        found = [d for b in token_files.read_token_files(spark, path).orderBy("start").collect()
                 for d in token_files.block_documents(b.asDict())]
        assert len(found) == both.count()
        assert [d[0] for d in found[1:]] == sorted(d[0] for d in found[1:])
        for doc_id, start, ids in found:
            assert (start, ids.tolist()) == (at, expected[doc_id])
            at += len(ids)


def test_leaks_match_brute_force(spark):
    rng = random.Random(2)
    prose = lambda n: [str(rng.randint(0, 10**6)) for _ in range(n)]
    items = [prose(n) for n in (5, 12, 15, 40, 90, 3)]
    inside = [*prose(50), *items[3], *prose(3000)]
    partly = [*items[4][:80], *prose(10)]
    half = items[4][:50]
    docs = [inside, partly, half, items[0], items[5], prose(20), [*items[5], "x"]]
    frame = spark.createDataFrame([(i, " ".join(d).upper()) for i, d in enumerate(docs)] + [(8, "-"), (7, None), (None, "x")], "doc_id long, text string")
    bench = spark.createDataFrame([(i, ", ".join(t)) for i, t in enumerate(items)] + [(9, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(frame, bench).collect()}
    assert got == {(0, 3), (1, 4), (3, 0), (4, 5)}


def test_leaks_match_an_exact_search(spark):
    """Items of 1 to 60 words, with a growing number of words changed, in texts of up to 30,000 words; some rows repeat."""
    rng = random.Random(11)

    def prose(n):
        return [f"w{rng.randrange(300)}" for _ in range(n)]

    def windows(text):
        return {tuple(text[i:i + 5]) for i in range(max(len(text) - 4, 1))} if text else set()

    items = [prose(n) for n in (1, 4, 5, 6, 9, 15, 30, 60) for _ in range(3)]
    docs = [[], items[0], items[3]]
    for item in items:
        for changed in range(4):
            copy = list(item)
            for at in rng.sample(range(len(copy)), min(changed, len(copy))):
                copy[at] = "other"
            docs.append(prose(rng.choice([0, 40, 400])) + copy + prose(20))
    docs.append(prose(15_000) + items[-1] + prose(15_000))
    own, found = [windows(d) for d in docs], [windows(i) for i in items]
    expected = {(d, i): len(a & b) for d, a in enumerate(own) for i, b in enumerate(found) if len(a & b) >= 0.8 * len(b)}
    rows = [(i, " ".join(d)) for i, d in enumerate(docs)]
    got = decontamination.find_leaks(
        spark.createDataFrame(rows + rows[::7], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(t)) for i, t in [*enumerate(items), (2, items[2])]], "item_id long, text string")).collect()
    assert len(got) == len(expected) > 30
    assert {(r.doc_id, r.item_id): r.n_shared for r in got} == expected


def test_weak_secrets_need_a_partner(spark):
    """All credentials here are made up for the test."""
    far = "x " * 200
    texts = ["pwd: hunter22 only", "login=admin1 é pwd: hunter22", f"login=admin1 {far} pwd: hunter22",
             "PASSWORD='abc' token:abcdefg", "key AKIA" + "A1" * 8, "f" * 24 + " " + "f" * 23, None, ""]
    got = credentials.find_credentials(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r.doc_id: r.s for r in got.select("doc_id", credentials.span_text(F.col("spans")).alias("s")).collect()}
    assert spans == {0: "", 1: "linked:15:28", 2: "", 3: "assign:15:28", 4: "access:4:24", 5: "hex:0:24", 6: "", 7: ""}


def test_strong_secrets_match_brute_force(spark):
    # All credentials here are made up for the test.
    rng = random.Random(5)
    parts = ["token", "API-key", "api_key", "PassWord", "=", ": ", " = '", '"', "AKIA", "A1B2C3D4E5F6G7H8", "deadbeef01234567", "é", "\n", " ", "x9_"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(300)]
    patterns = [
        ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
        ("access", r"(AKIA[A-Z0-9]+)", 20), ("hex", r"([0-9a-f]+)", 24)]
    rows = [*enumerate(texts), (0, texts[0]), (None, None)]
    got = credentials.find_credentials(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    for r in got:
        text = "" if r.doc_id is None else texts[r.doc_id]
        expected = sorted((m.start(), rank, m.end()) for rank, (_, pattern, least) in enumerate(patterns, 1)
                          for m in re.finditer(pattern, text) if len(m[1]) >= least)
        assert [(s["start"], s["rank"], s["end"]) for s in r.spans if s["kind"] != "linked"] == expected


def test_secrets_in_configuration_are_linked(spark):
    """All credentials here are made up for the test."""
    key = "AKIA" + "B2" * 8
    texts = [f"aws_access_key_id = {key}\naws_secret_access_key = madeUp/Secret+1", "DB_USER=admin1\nDB_PASS=hunter22",
             "user-name: admin1, smtp-pwd-2: hunter22", "user_pwd=hunter22", f"aws_access_key_id = {key}",
             "aws_secret_access_key = madeUp/Secret+1", "DB_USER=admin1 compass=hunter22"]
    got = credentials.find_credentials(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    linked = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "linked"] for r in got.collect()}
    assert linked == {0: ["secret_access_key = madeUp/Secret+1"], 1: ["PASS=hunter22"], 2: ["pwd-2: hunter22"],
                      3: [], 4: [], 5: [], 6: []}


def test_rules_and_trust_decide_urls(spark):
    link = '<a href="http://{}/">x</a>'
    pages = [("https://A.Example.net/en/1", link.format("friend.io")), ("http://bad.net/x?y", ""),
             ("http://friend.io", ""), ("http://shady.io/a#b", link.format("bad.net")), ("http://alone.io/", None),
             (None, None), ("no url", ""), ("http://example.net", "")]
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in host_trust.judge_urls(frame).collect()}
    assert got == {0: ("a.example.net", "/en/1", "example.net/en/", "allow"), 1: ("bad.net", "/x", "net/", "block"),
                   2: ("friend.io", "", None, "allow"), 3: ("shady.io", "/a", None, "block"), 4: ("alone.io", "/", None, "allow"),
                   5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("example.net", "", None, "allow")}


def test_one_blocked_page_does_not_block_its_host(spark):
    urls = ["http://example.com/de/1", "http://example.com/en/1", "http://example.com/en/2",
            *(f"http://www.example.com/de/{i}" for i in range(3)), "http://www.example.com/en"]
    frame = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in host_trust.judge_urls(frame).collect()}
    assert [got[i] for i in range(7)] == ["block", "allow", "allow", "block", "block", "block", "block"]


def test_rule_statistics_match_brute_force(texts):
    texts = [*texts, "a b c d e f\na b c d e f\n\n", "### |x|"]
    got = quality_forest.text_counts(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        w = words(text)
        windows = Counter(tuple(w[j:j + 5]) for j in range(len(w) - 4))
        repeated = {k for j in range(len(w) - 4) if windows[tuple(w[j:j + 5])] > 1 for k in range(j, j + 5)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        assert [got[c][i] for c in quality_forest.COUNTS] == [
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)]


def test_forest_agrees_with_held_out_labels(spark):
    """Calibrated on documents with even ids, measured on the labels of the others."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = jobs.table(spark, folder, "labels").where("quality is not null")
    judged = quality_forest.judge_quality(jobs.table(spark, folder, "documents"), labels.where("doc_id % 2 = 0"))
    seen = judged.where("not base_failed").join(labels.where("doc_id % 2 = 1"), "doc_id")
    kept = {r.quality: r.kept for r in seen.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.97 and kept[0] < 0.1


def test_sources_stay_within_one_block_of_their_weight():
    weights = {"a": 0.5, "b": 0.3, "c": 0.17, "d": 0.03, "e": 1e-9}
    shares = source_mixing.whole_shares(weights, 997)
    slots = source_mixing.schedule_period(shares)
    assert sorted(s for own in slots.values() for s in own) == list(range(997))
    for source, own in slots.items():
        had = np.cumsum(np.isin(np.arange(997), own))
        assert np.abs(had - shares[source] / 997 * np.arange(1, 998)).max() < 1


def test_mixing_keeps_every_row(docs):
    mixed = source_mixing.in_mixed_order(source_mixing.mix_sources(docs, block_chars=500)).collect()
    assert len(mixed) == docs.count()
    assert [r.slot for r in mixed] == sorted(r.slot for r in mixed)


def test_empty_tables(spark, docs, tmp_path):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    bench = spark.createDataFrame([], "item_id long, text string")
    results = [
        shared_passages.remove_shared_passages(none), repeated_lines.remove_repeated_lines(none),
        near_duplicates.near_duplicate_classes(none), quality_forest.judge_quality(none, labels),
        decontamination.find_leaks(docs, bench), credentials.find_credentials(none), source_mixing.mix_sources(none),
        context_tree.score_texts(none.withColumn("held_out", F.lit(False))),
        host_trust.judge_urls(spark.createDataFrame([], "page_id long, url string, html string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    token_files.write_token_files(none, str(tmp_path / "none"), jobs.tokenizer_file(), end_id=1)
    assert jobs.token_digests(spark, str(tmp_path / "none")).count() == 0


def test_stages_keep_columns_with_clashing_names(spark, tables):
    import corpus_pipeline

    rows = [(i, f"{i} a b c d e" if i != 2 else None, "s", i, i, i, i) for i in [*range(6), 3]]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, block long, slot long, place long, _key long")
    for stage in (corpus_pipeline.keep_one_of_each_class, corpus_pipeline.interleave_sources):
        out = stage(spark, frame, tables)
        assert out.columns == frame.columns
        assert all(len({r.doc_id, r.block, r.slot, r.place, r["_key"]}) == 1 for r in out.collect())
        assert out.select("doc_id").distinct().count() == 6
        assert stage(spark, frame.where("false"), tables).count() == 0


def test_pipeline_runs_every_stage(spark, tables):
    import corpus_pipeline

    got = corpus_pipeline.run(spark, tables)
    total = spark.read.parquet(f"{tables}/documents.parquet").count()
    assert 0.5 * total < got.count() < total
    ends = sorted((r.start, r.start + r.n_tokens) for r in got.collect())
    assert all(a[1] == b[0] for a, b in zip(ends, ends[1:], strict=False))
