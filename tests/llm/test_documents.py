"""Operators on document tables, against plain Python over small rows and the sample tables."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import decontaminate, language, mixing, quality, secrets, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, row int, words int"
LONG = " ".join(f"word{i % 997}" for i in range(50_000))
ODD = [
    (1, None, None, None, None, None, None, None), (2, "", "en", "a", 0, None, None, None), (3, " \n\t", "en", "a", 3, "x", 1, 1),
    (4, "one", "en", None, 3, None, None, None), (4, "one", "en", None, 3, None, None, None), (5, LONG, None, "a", 1, None, None, None),
    (6, "One", "de", "b", 3, None, None, None), (7, "日本語 ✓   É é", "fr", "b", 9, None, None, None),
]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, blanks, ties, repeated rows, a long text and columns whose names the operators also use."""
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))


def rows_by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_filters_keep_rows_and_columns(odd, spark):
    items = spark.createDataFrame([(1, "ONE"), (2, None), (3, " ")], "item_id long, text string")
    assert decontaminate.drop_contaminated(odd, items).columns == odd.columns
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(odd, items).collect()) == [1, 2, 3, 5, 7]
    assert sorted(secrets.mask_secrets(odd).collect(), key=str) == sorted(odd.collect(), key=str)
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(odd).collect()) == [1, 4, 5, 7]
    assert mixing.take_mix(odd).columns == quality.remove_frequent_lines(odd).columns == odd.columns
    assert {r.doc_id for r in language.keep_identified(odd).collect()} <= {4, 5, 6, 7}


def test_empty_tables(odd, spark):
    none, items = odd.limit(0), spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (simhash.near_duplicates(none), mixing.mix_sources(none), decontaminate.contamination(none, items),
                   secrets.secret_spans(none), quality.judge(none), language.identify_languages(none), toxicity.score_toxicity(none, labels)):
        assert result.count() == 0
    assert decontaminate.contamination(odd, items).filter("contaminated").count() == 0
    assert {r.score for r in toxicity.score_toxicity(odd, labels).collect()} == {0.5}


def test_near_duplicates_equal_all_pairs(documents):
    found = simhash.near_duplicates(documents).collect()
    texts = {r.doc_id: r.text for r in documents.collect()}
    bits = {i: simhash.text_fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in bits}
    for _ in range(len(bits)):
        after = {i: min(group[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 3) for i in bits}
        if after == group:
            break
        group = after
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in found} == {i: (bits[i], group[i]) for i in bits}


@pytest.mark.parametrize("spread", [6, 12])
def test_large_groups_lose_no_connection(spark, spread):
    """Thousands of fingerprints that differ in few bits, beside some far away."""
    random = np.random.default_rng(spread)
    bits = {int(np.bitwise_xor.reduce(np.uint64(1) << random.integers(0, spread, 4, np.uint64))) for _ in range(3000)}
    bits = sorted(bits | {int(b) for b in random.integers(0, 2**62, 50)})
    left, groups = set(bits), []
    while left:
        reached, new = set(), {left.pop()}
        while new:
            reached |= new
            new = {b for b in left if any((a ^ b).bit_count() <= 3 for a in new)}
            left -= new
        groups.append(min(reached))
    classes = spark.createDataFrame([(b, b) for b in bits], "bits long, node long")
    links = simhash.fingerprint_links(classes)
    assert links.count() < 20 * len(bits) * 16
    found = simhash.connected_components(links)
    alone = len(bits) - found.select("node").distinct().count()
    assert alone + found.select("component").distinct().count() == len(groups)


def test_large_keys_are_split(spark, monkeypatch):
    """One template's variants share most keys; split groups give the same components as whole ones."""
    random = np.random.default_rng(5)
    bits = sorted({int(np.bitwise_xor.reduce(np.uint64(1) << random.integers(0, 62, 5, np.uint64))) for _ in range(4000)})
    classes = spark.createDataFrame([(b, b) for b in bits], "bits long, node long")
    whole = {tuple(r) for r in simhash.connected_components(simhash.fingerprint_links(classes)).collect()}
    monkeypatch.setattr(simhash, "GROUP_ROWS", 50)
    assert {tuple(r) for r in simhash.connected_components(simhash.fingerprint_links(classes)).collect()} == whole


def test_rows_without_id_link_others(spark, monkeypatch):
    """The texts stand for fingerprints 0, 7 and 63, each within three bits of the next."""
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, _: docs.select("doc_id", F.col("text").cast("long").alias("bits")))
    docs = spark.createDataFrame([(1, "0"), (None, "7"), (2, "63"), (3, "4095"), (None, "65535")], "doc_id long, text string")
    found = {(r.doc_id, int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(1, 0, 1), (None, 7, 1), (2, 63, 1), (3, 4095, 3), (None, 65535, None)}


def test_documents_without_an_id_of_their_own_stay(spark):
    texts = [" ".join(f"{word}{i}" for i in range(40)) for word in ("one", "two", "three", "four", "five")]
    rows = [(7, texts[0], "a", 1), (7, texts[1], "a", 1), (None, texts[2], None, 1), (None, texts[3], "a", 1), (8, texts[4], "a", 1), (9, texts[4], "a", 2)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, source string, `__copies` int")
    assert Counter(map(tuple, simhash.drop_near_duplicates(docs).collect())) == Counter(rows[:5])
    mixed = Counter(map(tuple, mixing.take_mix(docs, weights=(1.0,)).collect()))
    assert set(mixed) <= set(rows) and sum(mixed.values()) in (6, 7, 8)
    assert set(mixing.take_mix(docs.filter("doc_id IS NULL"), weights=(1.0,)).collect()) == set(docs.filter("doc_id IS NULL").collect())


def test_mix_meets_targets(documents):
    rows = mixing.mix_sources(documents).collect()
    assert sorted(rows) == sorted(mixing.mix_sources(documents.repartition(7)).collect())
    sources = {r.doc_id: r.source for r in documents.collect()}
    taken, largest, target = Counter(), Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size and r.taken == r.copies * r.size and r.target <= 3 * r.source_size + 1e-6
        taken[sources[r.doc_id]] += r.taken
        largest[sources[r.doc_id]] = max(largest[sources[r.doc_id]], r.size)
        target[sources[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in target)


def test_targets_stop_at_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 60), ("b", 1), ("c", 29), (None, 10)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == {"a": pytest.approx(97 * 1 / 5), "b": 3, "c": pytest.approx(97 * 3 / 5), None: pytest.approx(97 * 1 / 5)}


@pytest.mark.parametrize("broadcast_bytes", [decontaminate.BROADCAST_BYTES, 0])
def test_contamination_equals_a_plain_search(spark, documents, data_root, monkeypatch, broadcast_bytes):
    """Every window of every item is looked for at every place."""
    monkeypatch.setattr(decontaminate, "BROADCAST_BYTES", broadcast_bytes)

    def words_of(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))

    items = spark.read.parquet(os.path.join(data_root, "sf0.001", "benchmark.parquet"))
    rows = documents.unionByName(spark.createDataFrame(ODD, SCHEMA).select(*documents.columns))
    windows = {}
    for r in items.collect():
        item = words_of(r.text)
        for i in range(max(len(item) - 9, 1) if item else 0):
            windows.setdefault(tuple(item[i:i + 10]), set()).add(str(r.item_id))
    sizes, want = {len(w) for w in windows}, Counter()
    for r in rows.collect():
        text, hit, found = words_of(r.text), set(), set()
        for size in sizes:
            for i in range(len(text) - size + 1):
                if ids := windows.get(tuple(text[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= ids
        want[r.doc_id, len(text), len(hit), tuple(sorted(found)), bool(hit)] += 1
    got = decontaminate.contamination(rows, items).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.found_items), r.contaminated) for r in got) == want
    assert any(r.contaminated for r in got)


def test_contamination_counts_covered_words(spark):
    item = " ".join("abcdefghijkl")
    docs = spark.createDataFrame([
        (1, f"x {item.upper()} y"), (2, "x " + item[2:] + "!"), (3, item[:17]), (4, "Two, WORDS two words"), (5, None)], "doc_id long, text string")
    items = spark.createDataFrame([(10, item), (9, "two words"), (9, "two words"), (8, None)], "item_id long, text string")
    found = rows_by_id(decontaminate.contamination(docs, items))
    assert [(found[i].n_words, found[i].n_hit, found[i].found_items) for i in range(1, 6)] == [
        (14, 12, ["10"]), (12, 11, ["10"]), (9, 0, []), (4, 4, ["9"]), (0, 0, [])]


@pytest.mark.parametrize("broadcast_bytes", [decontaminate.BROADCAST_BYTES, 0])
def test_contamination_of_rows_that_share_an_id(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontaminate, "BROADCAST_BYTES", broadcast_bytes)
    rows = [(None, "Two words"), (None, "other text"), (None, None), (1, "two words, more"), (1, "more"), (1, "two words, more"), (2, "")]
    items = spark.createDataFrame([(9, "two words")], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontaminate.contamination(docs, items).select("doc_id", "n_words", "n_hit").collect()
    assert Counter(map(tuple, found)) == Counter([(None, 2, 2), (None, 2, 0), (None, 0, 0), (1, 3, 2), (1, 1, 0), (1, 3, 2), (2, 0, 0)])
    assert Counter(map(tuple, decontaminate.drop_contaminated(docs, items).collect())) == Counter([rows[i] for i in (1, 2, 4, 6)])


def test_contamination_joins_documents_without_their_texts(spark, documents):
    items = spark.createDataFrame([(9, "a passage of more than three words")], "item_id long, text string")
    node = decontaminate.contamination(documents, items)._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Join":
        node = node.children().head()
    sent = node.left().output().toString()
    assert "n_words#" in sent and "text#" not in sent


def test_certain_secrets_equal_a_plain_search(spark, documents):
    """The credentials in the added rows are made up for the test."""
    added = [(10_001, "😀 API-KEY='ab' apikey: 'abcdefgh12' token==x passwd=12345678"), (10_002, "AKIA" + "Z" * 12 + " AKIAB " + "f0" * 20 + "\n" + "e" * 31),
             (10_003, None), (10_004, "token=" + "a1" * 100_000), (10_005, "secret secret = password:abcdefgh")]
    rows = documents.select("doc_id", "text").union(spark.createDataFrame(added, "doc_id long, text string"))
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = [(re.compile(assign, re.I | re.A), 2, 8), (re.compile("AKIA[A-Z0-9]+"), 0, 16), (re.compile("[0-9a-f]+"), 0, 32)]
    found = rows_by_id(secrets.secret_spans(rows))
    for r in rows.collect():
        want = sorted((m.start(), k, m.end()) for k, (pattern, group, least) in enumerate(kinds)
                      for m in pattern.finditer(r.text or "") if len(m[group]) >= least)
        assert [tuple(s) for s in found[r.doc_id].spans if s.kind < 3] == want


def test_secrets_are_counted_by_kind(spark, data_root):
    for r in secrets.run_secret_scan(spark, os.path.join(data_root, "sf0.001")).collect():
        kinds = [span.split(":")[0] for span in r.spans.split(",")]
        assert [r.n_assign, r.n_access, r.n_hex] == [kinds.count(kind) for kind in ("assign", "access", "hex")]


def test_weak_parts_need_a_complement(spark):
    """The credentials are made up for the test."""
    account, secret, place = "user: jane.doe", 'token="abcd1234efgh"', "https://api.example.org/v1"
    docs = spark.createDataFrame(list(enumerate([
        f"{account} and {place}", f"{account}\n{secret}", f"{account}\n\n{secret}", f"{account}{' ' * 400}{secret}",
        f"é😀 {secret} {place}", "token = token = abcdefgh12", None])), "doc_id long, text string")
    found = {i: [secrets.NAMES[s.kind] for s in r.spans] for i, r in rows_by_id(secrets.secret_spans(docs)).items()}
    assert found == {0: [], 1: ["account", "assign"], 2: ["assign"], 3: ["assign"], 4: ["assign", "endpoint"], 5: [], 6: []}
    masked = rows_by_id(secrets.mask_secrets(docs))
    assert masked[4].text == f"é😀 {secrets.MASK}\" {secrets.MASK}" and masked[0].text == f"{account} and {place}"


def test_shared_lines_deplete_documents(spark):
    notice = "this notice is on every page of the host and says nothing"
    docs = spark.createDataFrame(
        [(i, f"{notice} {i}\n" + " ".join(f"own{i}x{k}" for k in range(40 * (i % 2))), "a") for i in range(60)], "doc_id long, text string, source string")
    found = quality.judge(docs).collect()
    assert all(r.kept == (r.doc_id % 2 == 1) and r.words_removed == 13 for r in found)
    assert all("notice" not in r.text for r in quality.remove_frequent_lines(docs).collect())


def test_shared_lines_of_a_large_host(spark):
    """A notice in 300 of 12,000 documents is as much boilerplate as in a small host; a line in 20 documents is not."""
    notice, rare = "this notice is on some pages of the host and says nothing", "this line is only on a few pages of the host"
    shared = F.when(F.col("id") < 300, notice).when(F.col("id") < 320, rare).otherwise("")
    own = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(12)), lambda k: F.concat(F.lit("own"), "id", F.lit("x"), k)), " ")
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.concat_ws(
        "\n", shared, F.when(F.col("id") % 2 == 1, own)).alias("text"))
    found = quality.judge(docs).filter("doc_id < 320").collect()
    assert {r.doc_id: r.words_removed for r in found} == {i: 12 * (i < 300) for i in range(320)}
    assert all(r.kept == (r.doc_id % 2 == 1 or r.doc_id >= 300) for r in found)


def test_repeated_runs_are_counted(documents):
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    for r in quality.judge(documents).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        runs = Counter(zip(*(words[i:] for i in range(5))))
        covered = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = [line for line in texts[r.doc_id].split("\n") if line.strip(" \t\n\v\f\r")]
        assert (r.n_words, r.n_repeat_words, r.word_chars) == (len(words), len(covered), sum(map(len, words)))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", texts[r.doc_id])), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 10 or 5 * len(covered) > len(words)) and r.kept <= (not r.base_failed)


def test_languages_of_held_out_documents(documents):
    found = language.identify_languages(documents).join(documents.select("doc_id", "lang"), "doc_id")
    checked = found.filter("held_out AND lang IS NOT NULL").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert checked >= 0.9


def test_unlearned_languages_are_rejected(spark, sf001):
    """The sentences, in Polish, Finnish, Turkish, Italian, Dutch and Hungarian, are made up for the test."""
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text", "lang")
    other = spark.createDataFrame([(-i, text, None) for i, text in enumerate([
        "Wczoraj wieczorem poszliśmy do kina, a potem wróciliśmy do domu przez stary park.",
        "Eilen illalla menimme elokuviin ja sen jälkeen kävelimme kotiin vanhan puiston läpi.",
        "Dün akşam sinemaya gittik ve sonra eski parkın içinden eve yürüdük.",
        "Ieri sera siamo andati al cinema e poi siamo tornati a casa attraverso il vecchio parco.",
        "Gisteravond gingen we naar de bioscoop en daarna liepen we door het oude park naar huis.",
        "Tegnap este moziba mentünk, aztán a régi parkon keresztül sétáltunk haza."], 1)], "doc_id long, text string, lang string")
    found = language.identify_languages(documents.unionByName(other)).filter("held_out OR doc_id < 0").collect()
    assert [r for r in found if r.accepted != (r.doc_id >= 0)] == []


def test_lexicon_matches_words_with_one_edit():
    lexicon = toxicity.Lexicon({"idiot": 3.0, "scum": 2.0, "réeux*": 1.0})
    matched = {w: lexicon.weight(w) for w in ("idiot", "idot", "idiiot", "1diot", "idiots", "idi", "idoit", "diiot", "idtoi", "scum", "scm", "réeuxment", "réeu")}
    assert matched == {"idiot": 3, "idot": 3, "idiiot": 3, "1diot": 3, "idiots": 3, "idi": 0, "idoit": 3, "diiot": 3, "idtoi": 0, "scum": 2, "scm": 0, "réeuxment": 1, "réeu": 0}


def test_stems_that_add_nothing_are_left_out(spark):
    """Every term over the bar counts, however many there are; the words are made up for the test."""
    words = [f"{a}{b}{c}zz{a}" for a in "bcdfghjk" for b in "aeiou" for c in "lmnprstvwxz"]
    texts = [(1, " ".join(words)) for _ in range(5)] + [(0, "clean words only") for _ in range(200)]
    found = toxicity.learn_terms(spark.createDataFrame(texts, "toxic int, text string"))
    assert set(found) == set(words) and len(words) > 400


def test_quoted_terms_count_apart():
    lexicon = toxicity.Lexicon({"idiot": 3.0})
    direct, quoted = (toxicity.text_features(t, lexicon) for t in ("you idiot!", 'the note read "what an idiot" again'))
    assert direct[0] == 3 and direct[3] == 0 and quoted[0] == 0 and quoted[3] == 3


def test_toxic_texts_are_found(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    found = toxicity.score_toxicity(docs, labels).filter("held_out").join(labels, "doc_id")
    hit, false = found.filter("predicted = 1").agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    assert hit >= 0.8 * found.filter("toxic = 1").count() and false <= 0.1 * hit
