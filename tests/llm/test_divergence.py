"""Source divergence against plain Python, and the sort of term pointers against Python's own."""

import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm import divergence
from tests.compare import assert_same, duck

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long, part string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(rows, min_documents=10, top=10):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        counts[lang or "", source or ""].update(terms_of(text))
        docs[lang or ""].update(set(terms_of(text)))
    found = set()
    for lang, source in counts:
        kept = {t for t, n in docs[lang].items() if n >= min_documents}
        sources = {s: c for (l, s), c in counts.items() if l == lang}
        whole = sum(sources.values(), Counter())

        def share(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p, q = share(sources[source]), share(whole)

        def far(t, other, p=p):
            return (p[t] - other[t]) ** 2 // (p[t] + other[t])

        pairs = [(s, sum(far(t, share(c)) for t in kept)) for s, c in sources.items() if s != source]
        terms = [(t, far(t, q)) for t in kept if sources[source][t] and p[t] > q[t]]
        for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
            items.sort(key=lambda i: (-i[1], i[0].encode()))
            found |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(items[:most], 1)}
    return found


def check(spark, rows):
    found = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == brute_force(rows)


def test_equal_to_plain_counts(spark, monkeypatch):
    """Nulls, texts without terms, repeated rows, ties, a very long text and term, and languages that keep no term."""
    random = np.random.default_rng(3)
    words = [f"{a}{b}" for a in ("Art", "ein", "é", "名", "q" * 90) for b in "abcdefgh"]
    rows = [(i, " ".join(random.choice(words, 30)), ["en", "de", None][i % 3], ["x", "y", "z", None, ""][i % 5], None, None, None) for i in range(150)]
    rows += [rows[0]] * 3 + [(900, None, "en", "empty", "t", 1, "p"), (901, "12 34 -", "fr", "x", None, None, None), (902, "un deux", "fr", "y", None, None, None)]
    rows += [(903, "Long " * 100_000, "en", "x", None, None, None)]
    check(spark, rows)
    monkeypatch.setattr(divergence, "_PART_ROWS", 7)
    check(spark, rows)


def test_matches_sql(spark, table_dir):
    assert_same(divergence.run_source_divergence(spark, table_dir).collect(), duck(table_dir).execute(divergence.SOURCE_DIVERGENCE_SQL).fetchall())


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text("ab", min_size=1, max_size=90), max_size=60))
def test_pointer_sort(terms):
    data = np.frombuffer("\0".join(terms).encode() + bytes(9), np.uint8)
    ends = np.cumsum([len(t) + 1 for t in terms], dtype=np.int64) - 1
    starts = ends - np.array([len(t) for t in terms], np.int64)
    order, first = divergence.sort_terms(data, starts, ends)
    placed = [terms[i] for i in order]
    assert placed == sorted(terms)
    assert first.tolist() == [i == 0 or placed[i] != placed[i - 1] for i in range(len(placed))]
