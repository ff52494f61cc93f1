"""Corpus operators against brute-force versions, on small made-up rows with odd cases among them."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from readflow.llm import (contamination, divergence, language, packing, phrases, positions, private_data, quality, search, simhash,
                          substrings, toxicity)
from readflow.llm.components import connected_components
from readflow.llm.revisits import canonical_url, resolve_revisits

WORDS = [a + b + c for a in ("ba", "ke", "lo", "mi", "nu") for b in ("ran", "sto", "vel", "dim") for c in ("", "a", "en", "ish")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, texts, first=1):
    """Rows with the given texts, and a column whose name the operators use for themselves."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts, first)], "doc_id long, text string, score string")


@pytest.fixture(scope="module")
def odd_texts():
    long = prose(1, 30_000)
    return [None, "", "   \n", "a", prose(2, 60), prose(2, 60), long, long + " end", "é" * 5000, "one two", prose(3, 14), "😀 " * 20]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 102), (5, 5)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert roots == {**{i: 1 for i in range(2, 61)}, 101: 100, 102: 100}


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark, odd_texts):
    near = [prose(9, 400).split() for _ in range(40)]
    for i, words in enumerate(near):
        words[i * 7 % 400] = f"edit{i}"
    texts = [*odd_texts, *[" ".join(w) for w in near], *[prose(50 + i, 40) for i in range(60)]]
    got = {r["doc_id"]: r for r in simhash.simhash_components(documents(spark, texts)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts, 1)}
    assert {i: f"{p:016x}" for i, p in prints.items()} == {i: r["fingerprint"] for i, r in got.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    assert group == {i: r["component_id"] for i, r in got.items()}


def test_one_document_of_each_group_stays(spark):
    rows = documents(spark, ["same text here"] * 3 + ["another text"]).unionByName(documents(spark, ["same text here"]))
    rows = rows.unionByName(spark.createDataFrame([(None, "no id here", "y")] * 2, rows.schema))
    kept = simhash.keep_one_of_each_group(rows, 3, 3)
    assert kept.columns == rows.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [(0, "no id here"), (1, "same text here"), (4, "another text")]


def test_masks_find_every_pair_within_the_distance():
    rng = np.random.default_rng(1)
    for total in (1000, 10 ** 6, 10 ** 10):
        both = np.full((64, 64), total / 4) + np.eye(64) * total / 4
        masks = simhash.probe_masks(total, both, 3)
        for _ in range(300):
            x = int(rng.integers(0, 1 << 63))
            y = x ^ sum(1 << int(b) for b in rng.choice(64, 3, replace=False))
            assert any(x & m == y & m for m in masks)


def test_repeated_passages_match_brute_force(spark, odd_texts):
    shared = prose(7, 30)
    texts = [*odd_texts, f"start {shared} end", f"{shared}", f"{shared} {shared}\tmore", prose(8, 12), "the " * 40, "the " * 30]
    got = {r["doc_id"]: r for r in substrings.remove_repeated_passages(documents(spark, texts)).collect()}
    seen = {}
    for i, text in enumerate(texts, 1):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[j:j + 13]) for j in range(len(words) - 12)]
        gone = {j + k for j, r in enumerate(runs) if r in seen for k in range(13)}
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        seen |= {r: i for r in runs if r not in seen}
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept_sha256"]) == (
            len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())


STRICT = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
          "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    def valid(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        doubled = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
                "card": 14 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, rule) in enumerate(STRICT.items())
             for m in re.finditer(rule, text or "") if valid(kind, m.group())]
    return ",".join(x[2] for x in sorted(found))


def test_strict_private_data_matches_plain_rules(spark, odd_texts):
    # Addresses and numbers here are made up for the test.
    texts = [*odd_texts, "é😀 a@b.cc_x@d.ef 1.2.3.4.5.6.7.8 999.1.1.1 001.002.3.255", "4111 1111 1111 1111 12 x 4111111111111111",
             "+1 (499) 555-6503 12 +1 (499) 555-6503-", "a" * 20000 + "@", "a@b" + ".c" * 9000, "1 " * 9000, "x@y z@w.com +++1234567890123"]
    for row in private_data.find_private_data(documents(spark, texts)).collect():
        expected = plain_spans(texts[row["doc_id"] - 1])
        assert row["base_sha256"] == hashlib.sha256(expected.encode()).hexdigest()
        assert set(expected.split(",")) <= set(row["spans"].split(","))
        assert row["n_email"] == expected.count("email")


def test_masked_and_ipv6_addresses_are_found_in_any_corpus(spark):
    # All addresses and numbers here are made up for the test.
    values = [("email", "jo.doe [at] mail [dot] example [dot] org"), ("email", "jane(at)example.com"), ("ip", "2001:0db8:85a3:0000:0000:8a2e:0370:7334"),
              ("ip", "2001:db8::8a2e:370:7334"), ("ip", "fe80::1")]
    other = ["sold (at) 4.50 each", "at 12:34:56 sharp", "50:06:0e:80:10:4f:2a:11 is a disk", "x[10::2]", "std::abs and add::face"]
    strict = "a@b.org 10.0.0.1 +1 (499) 555-6503 4111 1111 1111 1111 1234567 "
    for extra in ([], [strict * 3] * 40):
        texts = [*[f"Write to {v}. Please do, 1" for _, v in values], *other, *extra]
        got = {r["doc_id"]: r["spans"] for r in private_data.find_private_data(documents(spark, texts)).collect()}
        assert [got[i] for i in range(1, 11)] == [*[f"{k}:9:{9 + len(v)}" for k, v in values], *[""] * len(other)]
    clean = private_data.redact_documents(documents(spark, [f"to {v}." for _, v in values])).orderBy("doc_id")
    assert [r["text"] for r in clean.collect()] == [f"to [{k.upper()}]." for k, _ in values]


def test_redaction_keeps_the_rest_of_the_text(spark):
    rows = documents(spark, ["mail é@x me@host.org now", None, "no data"]).withColumn("n_chars", F.lit(0).cast("long"))
    got = {r["doc_id"]: (r["text"], r["n_chars"]) for r in private_data.redact_documents(rows).collect()}
    assert got == {1: ("mail é@x [EMAIL] now", 20), 2: (None, None), 3: ("no data", 7)}


def test_edited_benchmark_passages_are_found_and_clean_texts_left_alone(spark):
    items = [(i, prose(1000 + i, 20 + i)) for i in range(30)] + [(90, "too short"), (91, None), (92, "")]
    rng, texts, leaked = random.Random(5), [], {}
    for i, text in items[:30]:
        words = text.split()
        for _ in range(len(words) // 8):
            at = rng.randrange(len(words))
            words[at:at + 1] = rng.choice([[], ["Changed"], [words[at], "more"]])
        texts.append(f"{prose(i, 200)} {' '.join(words).upper()}! {prose(i + 77, 50)}")
        leaked[len(texts)] = i
    texts += [prose(3000 + i, 300) for i in range(30)] + [None, ""]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in contamination.benchmark_leaks(documents(spark, texts), benchmark).collect()}
    assert found == set(leaked.items())
    assert contamination.without_leaks(documents(spark, texts), benchmark).count() == len(texts) - len(leaked)
    assert contamination.without_leaks(documents(spark, texts), benchmark.limit(0)).count() == len(texts)


def test_long_passages_with_as_many_edits_as_allowed_are_found():
    rng, missed = random.Random(8), []
    for length in (250, 300, 350):
        passages = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(length)) for _ in range(10)]
        index = contamination.PassageIndex(list(range(10)), [p.encode() for p in passages], 0.8)
        for i, passage in enumerate(passages):
            words = passage.split()
            for at in sorted(rng.sample(range(length), length // 5), reverse=True):
                words[at:at + 1] = rng.choice([[], [], ["new"]])
            text = f"{prose(i, 50)} {' '.join(words)} {prose(i + 50, 50)}".encode()
            if i not in index.find(*contamination.hash_words([b"none", text])).get(1, {}):
                missed.append((length, i))
    assert missed == []


@pytest.mark.parametrize("change", [["add"], ["delete"], ["replace"], ["add", "delete", "replace"]])
def test_passages_with_any_kind_of_edits_are_found(change):
    rng, missed = random.Random(9), 0
    for length in (20, 60, 100):
        passages = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(length)) for _ in range(15)]
        index = contamination.PassageIndex(list(range(15)), [p.encode() for p in passages], 0.8)
        for i, passage in enumerate(passages):
            words = passage.split()
            for _ in range(length // 5):
                at, kind = rng.randrange(len(words)), rng.choice(change)
                words[at:at + (kind != "add")] = [] if kind == "delete" else ["new"]
            text = f"{prose(i, 50)} {' '.join(words)} {prose(i + 50, 50)}".encode()
            missed += i not in index.find(*contamination.hash_words([b"none", text])).get(1, {})
    assert missed <= 4


def plain_edits(passage, text):
    rows = [[0] * (len(text) + 1)]
    for i, p in enumerate(passage, 1):
        rows.append([i])
        for j, t in enumerate(text, 1):
            rows[i].append(min(rows[i - 1][j] + 1, rows[i][j - 1] + 1, rows[i - 1][j - 1] + (p != t)))
    return min(rows[-1])


def test_edit_distance_to_the_best_run_of_words():
    rng = np.random.default_rng(3)
    for _ in range(50):
        passage, text = (rng.integers(0, 4, rng.integers(1, 12)).astype(np.uint64) for _ in range(2))
        assert contamination.least_edits(passage, text) == plain_edits(passage.tolist(), text.tolist())


@pytest.mark.parametrize("capacity", [10, 64])
def test_packing_has_no_gaps_and_stays_near_the_bound(spark, capacity):
    lengths = np.random.default_rng(2).integers(1, capacity + 1, 3000).tolist()
    pieces = spark.createDataFrame([(i, 0, 0, n, 0) for i, n in enumerate(lengths)], "doc_id long, piece int, start long, length long, ids_crc32 long")
    got = packing.pack_pieces(pieces, capacity, group_pieces=400).toPandas()
    assert sorted(got["length"]) == sorted(lengths)
    got = got.sort_values(["sequence_id", "offset"])
    ends = got.groupby("sequence_id")["length"].cumsum()
    assert (got["offset"] == ends - got["length"]).all() and ends.max() <= capacity
    in_one_task = len(packing.best_fit_decreasing(np.array(lengths), capacity)[2])
    assert packing.least_bins(np.array(lengths), capacity) <= got["sequence_id"].nunique() <= 1.02 * in_one_task


def test_pieces_are_those_of_the_tokenizer(spark, odd_texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*odd_texts, "a  b \n c", "a 　 b", "\n\nx it's", " lead", "end <|endoftext|> x"]
    tokenizer, got = Tokenizer.from_file(path), {}
    for r in packing.pack_documents(documents(spark, texts), path).collect():
        got.setdefault(r["doc_id"], []).append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
    for i, text in enumerate(texts, 1):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert sum(p[2] for p in got[i]) == len(ids) and all(p[2] == 1024 for p in sorted(got[i])[1:])
        assert all(crc == crc32(np.array(ids[start:start + n], "<u4").tobytes()) for _, start, n, crc in got[i])


def test_remembered_words_give_the_ids_of_whole_texts():
    parts = [*"aB1!é中Ġ", *[" "] * 6, "\n", "\t", "\r", "\x1c", "\x85", "\u00a0", "\u200b", "\u3000", "'s", "<|endoftext|>"]
    draw = random.Random(4)
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(20_000)]
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    words = packing.WordTokens(path)
    whole = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(x, np.uint32).tolist() for x in words.encode(texts)] == whole


def test_every_token_is_reached_by_its_merges():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    names = tokenizer.get_vocab(with_added_tokens=False)
    bare = Tokenizer(tokenizer.model)  # merges only, without splitting texts first
    assert [e.ids for e in bare.encode_batch_fast(list(names), add_special_tokens=False)] == [[i] for i in names.values()]


@pytest.mark.parametrize("stretch_bytes,together", [(8_000_000, 500), (20_000, 500), (500, 3)])
def test_edited_texts_take_from_the_next_document(spark, odd_texts, monkeypatch, stretch_bytes, together):
    monkeypatch.setattr(phrases, "STRETCH_BYTES", stretch_bytes)
    monkeypatch.setattr(phrases, "STRETCHES_TOGETHER", together)
    texts = [*odd_texts, *[prose(200 + i, 300) for i in range(40)]]
    got = {r["doc_id"]: r for r in phrases.fingerprint_edits(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts, 1):
        text, after = text or "", texts[i % len(texts)] or ""
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert (got[i]["n_chars"], got[i]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert got[5]["fingerprint"] == got[6]["fingerprint"] and got[5]["near_next"] == 1
    assert all(got[i]["near_edited"] > got[i]["near_next"] for i in range(13, 50))


def test_repeated_and_missing_ids_have_a_next_document_each(spark, monkeypatch):
    rows = [(None, "n b"), (None, "n a"), *[(7, "same text")] * 3, (7, "other"), (9, None), (-3, "x y z")]
    inputs = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    expected = []
    for (doc_id, text), (_, after) in zip(inputs, inputs[1:] + inputs[:1]):
        text, after = text or "", after or ""
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        expected.append((str(doc_id), len(text), hashlib.sha256(edited.encode()).hexdigest()))
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for stretch_bytes in (8_000_000, 5):
        monkeypatch.setattr(phrases, "STRETCH_BYTES", stretch_bytes)
        got = [(str(r["doc_id"]), r["n_chars"], r["edited_sha256"]) for r in phrases.fingerprint_edits(table).collect()]
        assert sorted(got) == sorted(expected)


def test_languages(spark):
    # Invented languages: words of two disjoint sets of syllables.
    say = lambda seed, parts: " ".join("".join(random.Random(seed * 99 + i).choices(parts, k=3)) for i in range(40))
    rows = [(i, say(i, ["ba", "lo", "ke"] if i % 2 else ["zür", "gny", "äff"]), ["xx", "yy"][i % 2]) for i in range(120)]
    rows += [(500, None, "xx"), (501, "123 !?", None), (502, "", "yy")]
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert {got.pop(i) for i in (500, 501, 502)} == {"und"}
    assert got == {i: lang for i, _, lang in rows[:120]}


def test_languages_of_one_script_are_told_apart(spark):
    # Invented languages of one script each, one of them beyond U+FFFF.
    parts = {"aa": ["\u0431\u0430", "\u043b\u043e"], "bb": ["\u0433\u0443", "\u0436\u0438"], "cc": ["\U00010330\U00010331", "\U00010332"], "dd": ["\U00010333\U00010334", "\U00010335"]}
    rows = [(i, " ".join("".join(random.Random(i * 99 + j).choices(parts[lang], k=3)) for j in range(9)), lang)
            for i, lang in enumerate([*parts] * 40)]
    got = language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in got} == {i: lang for i, _, lang in rows}


def test_rare_languages_are_learned_from_a_large_table(spark):
    # Invented languages, one of them with 5 texts among 3,000.
    say = lambda seed, parts: " ".join("".join(random.Random(seed * 99 + i).choices(parts, k=3)) for i in range(20))
    rows = [(i, say(i, ["zür", "gny", "äff"] if i % 600 == 7 else ["ba", "lo", "ke"]), "yy" if i % 600 == 7 else "xx") for i in range(3000)]
    table = spark.createDataFrame([*rows, *[(i, "123", "yy") for i in range(3000, 4000)]], "doc_id long, text string, lang string")
    names, directions = language.fit_languages(table, 50)
    assert names == ["xx", "yy"]
    got = table.where("doc_id < 3000").select("lang", language.language("text", names, directions)["lang"].alias("found"))
    assert got.where("lang != found").count() == 0


@pytest.mark.parametrize("label,score", [("toxic", toxicity.score_toxicity), ("quality", quality.score_quality)])
def test_classifiers_on_held_out_rows(spark, label, score):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("documents", "labels"))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "word " * 50_000)], "doc_id long, text string")
    got = score(docs.select("doc_id", "text").unionByName(odd), labels)
    assert got.where("score between 0 and 1").count() == docs.count() + 3
    held = got.where("held_out").join(labels, "doc_id")
    assert held.where(F.col("predicted") == F.col(label)).count() >= 0.9 * held.count()


def test_revisits_take_the_latest_earlier_response(spark):
    day = 86_400
    rows = [(1, "HTTP://Host.com:80", 0, "response", {"ETag": '"a"', "Content-Type": "t"}, "old"),
            (2, "http://host.com/#x", 5 * day, "response", {"etag": '"b"', "X": "1"}, "new"),
            (3, "http://host.com/", 9 * day, "revisit", {"ETag": 'W/"b"', "X": "2", "Content-Length": "0"}, None),
            (4, "http://host.com/", 3 * day, "revisit", {"ETag": '"a"'}, None),
            (5, "http://host.com/", 5 * day + 1, "revisit", {"ETag": '"c"'}, None),
            (6, "http://host.com/", -1, "revisit", {}, None), (7, None, 1, "revisit", None, None)]
    table = spark.createDataFrame(rows, "record_id long, url string, at long, kind string, headers map<string,string>, payload string")
    table = table.withColumn("captured_at", F.timestamp_seconds("at"))
    got = {r["record_id"]: r for r in resolve_revisits(table.unionByName(table)).collect()}
    assert {i: (r["status"], r["response_id"], r["payload"]) for i, r in got.items()} == {
        3: ("resolved", 2, "new"), 4: ("resolved", 1, "old"), 5: ("changed", 2, None), 6: ("missing", None, None), 7: ("missing", None, None)}
    assert got[3]["headers"] == {"etag": 'W/"b"', "x": "2"} and got[4]["headers"]["content-type"] == "t"
    # Nothing without a URL or a time is resolved, and rows without an id are all kept.
    odd = [(1, None, 0, "response", {}, "a"), (2, None, 5, "revisit", {}, None), (3, "http://b/", None, "response", {}, "b"),
           (4, "http://b/", None, "revisit", {}, None), (None, "http://c/", 9, "revisit", {}, None), (None, "http://c/", 9, "revisit", {}, None),
           (7, "http://c/", 1, "response", {}, "c"), (None, "http://c/", 2, "response", {}, "d")]
    odd = spark.createDataFrame(odd, table.drop("captured_at").schema).withColumn("captured_at", F.timestamp_seconds("at"))
    got = sorted((r["record_id"] or 0, r["status"], r["payload"]) for r in resolve_revisits(odd).collect())
    assert got == [(0, "resolved", "c"), (0, "resolved", "c"), (2, "missing", None), (4, "missing", None)]
    url = spark.range(1).select(canonical_url(F.lit("https://A.b:443/P?#f"))).first()[0]
    assert url == "https://a.b/P"


def plain_ranking(texts, items):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = {i: Counter(terms(t)) for i, t in texts}
    docs, total = sum(1 for c in counts.values() if c), sum(c.total() for c in counts.values())
    found = []
    for item, text in items:
        scores = []
        for i, count in counts.items():
            m, score = 10 + 90 * count.total() * docs // total, 0
            for term in set(terms(text)) & set(count):
                having = sum(term in c for c in counts.values())
                weight = math.floor(1000 * math.log((2 * docs + 2) / (2 * having + 1)))
                score += weight * (10 ** 9 * count[term] // (1000 * count[term] + 8 * m))
            scores += [(-score, i)] * (score > 0)
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:10], 1)]
    return found


@pytest.mark.parametrize("pass_bytes", [1 << 20, 2000])
def test_ranked_documents_match_brute_force(spark, odd_texts, monkeypatch, pass_bytes):
    monkeypatch.setattr(search, "PASS_BYTES", pass_bytes)
    monkeypatch.setattr(search, "ITEMS_PER_TILE", 3)
    monkeypatch.setattr(search, "TERMS_PER_TILE", 7)
    texts = [*odd_texts, *[prose(i, 30) for i in range(60)], *["Same bakeran-text, 42 É"] * 25]
    items = [(i, prose(500 + i, 15)) for i in range(20)] + [(30, "same BAKERAN 42 É"), (31, "unseen"), (32, ""), (33, None), (None, "same")]
    got = search.rank_documents(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r) for r in got.collect()) == plain_ranking(list(enumerate(texts, 1)), items[:-1])


def test_terms_of_odd_texts_are_counted(spark):
    # Made-up texts, one of them damaged on purpose.
    items = search.ItemTerms([(1, "b é1"), (1, "A"), (2, "")])
    assert items.vocabulary.to_pylist() == [b"a", b"b", "é1".encode()]
    count, *found = items.occurrences([b"", b" a,,A  x ", "É1 é1\tb b\n\nb".encode(), b"--", b"\xff \x00b"])
    assert count.tolist() == [0, 3, 5, 0, 2] and list(zip(*map(list, found))) == [(1, 0, 2), (2, 1, 3), (2, 2, 1), (4, 1, 1)]
    # Repeated ids are ranked as often as they come; rows without an id count for the statistics alone.
    rows = [(1, "alpha beta"), (1, "alpha beta"), (None, "alpha alpha"), (2, None), (3, ""), (4, " ,,alpha--  ALPHA.. ")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = search.rank_documents(table, spark.createDataFrame([(7, "Alpha"), (7, "gamma")], "item_id long, text string")).collect()
    assert sorted((r["item_id"], r["rank"], r["doc_id"]) for r in got) == [(7, 1, 4), (7, 2, 1), (7, 3, 1)]


@pytest.mark.parametrize("bundle_bytes,split", [(8_000_000, 8_000_000), (3000, 50)])
def test_repeated_bytes_match_brute_force(spark, odd_texts, monkeypatch, bundle_bytes, split):
    for name, value in (("BUNDLE_BYTES", bundle_bytes), ("SHARD_BYTES", 20 * bundle_bytes), ("SHARD_STRETCHES", split)):
        monkeypatch.setattr(positions, name, value)
    shared, draw = prose(7, 30), random.Random(6)
    texts = [*odd_texts, shared, f"é{shared}", shared[3:53], shared[3:52], "ab" * 60, "ba" * 60, " " * 100, " " * 300]
    texts += ["".join(draw.choice([shared[a:a + n], prose(a, 3)]) for a, n in [(draw.randrange(150), draw.randrange(30, 90)) for _ in range(6)])
              for _ in range(60)]
    rows = documents(spark, texts).repartition(5)
    extra = spark.createDataFrame([(None, shared, "x"), (None, None, "x"), (13, shared, "x")], rows.schema)
    got = [tuple(r) for r in positions.remove_repeated_bytes(rows.unionByName(extra)).collect()]
    seen, expected = {}, [(None, len(shared), 0, 0, hashlib.sha256(shared.encode()).hexdigest()), (None, 0, 0, 0, hashlib.sha256(b"").hexdigest())]
    for i, text in enumerate(texts, 1):
        data, gone = (text or "").encode(), set()
        for j in range(len(data) - 49):
            if seen.setdefault(data[j:j + 50], i) < i:
                gone.update(range(j, j + 50))
        kept = bytes(b for j, b in enumerate(data) if j not in gone)
        expected += [(i, len(data), len(gone), sum(j - 1 not in gone for j in gone), hashlib.sha256(kept).hexdigest())] * (2 if i == 13 else 1)
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def plain_audit(rows, least):
    terms = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found = []
    for lang in {r[1] or "" for r in rows}:
        own = [(source or "", Counter(terms(text))) for text, other, source in rows if (other or "") == lang]
        having = Counter(t for _, c in own for t in c)
        kept = [t for t, n in having.items() if n >= least]
        counts = {s: Counter() for s, _ in own}
        for source, count in own:
            counts[source].update({t: count[t] for t in kept if t in count})
        share = lambda c: {t: 1 + 10 ** 9 * (c[t] + 5) // (c.total() + 5 * len(kept)) for t in kept}
        whole, shares = share(sum(counts.values(), Counter())), {s: share(c) for s, c in counts.items()}
        for source, p in shares.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other) for other, q in shares.items() if other != source]
            above = [(whole[t] - p[t], t) for t in kept if counts[source][t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(above)[:50])):
                found += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(found)


def test_source_divergence_matches_brute_force(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(divergence, "SHARD_BYTES", 50_000)
    monkeypatch.setattr(divergence, "TERMS_PER_PART", 9)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 100)
    draw = random.Random(3)
    rows = [(prose(i, 20) + draw.choice(["", " É1é x2", " THE the"]), draw.choice(["xx", "yy", None]), draw.choice("abcd")) for i in range(300)]
    rows = [(t, lang, s) for t, lang, s in rows] + [(t, "xx", None) for t in odd_texts] + [("rare words", "zz", "a"), (None, "zz", "b"), ("", "yy", "empty")]
    table = spark.createDataFrame(rows, "text string, lang string, source string").repartition(4)
    for least in (30, 5):
        assert sorted(tuple(r) for r in divergence.audit_sources(table, least).collect()) == plain_audit([(t, a, b) for t, a, b in rows], least)


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for job in (private_data.find_private_data, simhash.simhash_components, substrings.remove_repeated_passages, phrases.fingerprint_edits,
                lambda d: packing.pack_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")),
                lambda d: quality.score_quality(d, labels), lambda d: toxicity.score_toxicity(d, labels),
                positions.remove_repeated_bytes, lambda d: search.rank_documents(d, d.withColumnRenamed("doc_id", "item_id")),
                lambda d: language.identify_languages(d.withColumn("lang", F.lit("x"))),
                lambda d: divergence.audit_sources(d.select("text", F.lit("x").alias("lang"), F.lit("y").alias("source")))):
        assert job(none).count() == 0
    assert [r["score"] for r in quality.score_quality(documents(spark, ["x", None]), labels).collect()] == [0.5, 0.5]
