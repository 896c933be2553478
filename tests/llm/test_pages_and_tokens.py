import os
import time

import pytest

from tessera.llm import page_text
from tessera.llm.token_rollup import TokenRollup

PARTS = " ".join(f"Sentence number {i} has some words." for i in range(12))


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"), ("<p>a<b>b</b>\n c<br>d</p>", "ab c d"),
    ("<html><body><nav><a href=x>Menu</a></nav><article><h1>Title</h1><p>One &lt; two<p>Th&eacute; <i>e</i>nd</article>"
     "<div class='comments'><p>First!</p></div><footer>&copy;</footer><script>var a='<p>no</p>'</script></body></html>", "Title One < two Thé end"),
    (f"<body><div id=sidebar><p>Side</p></div><div><p>{PARTS}</p><p>{PARTS}</p><p>Short.</p></div><div class=ad>Buy</div></body>",
     f"{PARTS} {PARTS} Short."),
])
def test_main_text(html, text):
    assert page_text.main_text(html) == text


@pytest.mark.parametrize("page", [
    "<html><head><title>Title</title><meta charset=utf-8><body><p>{}</p></body></html>", "<head><title>Title</title><p>{}</p>",
    "<body><form action=x><div><p>{}</p></div><div class=sidebar>Side</div></form></body>",
    "<body><form><article><p>{}</p></article><div id=comments><article>First!</article></div></form></body>",
    "<body class=x><div class='page has-sidebar'><p>{}</p></div></body>", "<div class=no-sidebar><article><p>{}</p></article></div>",
    "<div class='post comments-open'><p>{}</p></div><form>Search</form>", "<div class=social><main><p>{}</p></main></div><div class=ad-banner>Buy</div>",
])
def test_wrappers_keep_the_article(page):
    assert page_text.main_text(page.format(PARTS)) == PARTS


@pytest.mark.parametrize("page, text", [
    ("<article><section><p>{0}</p><p>{0}</p></section><section><h2>More</h2><p>Short.</p></section></article>", "{0} {0} More Short."),
    ("<main><h1>Title</h1><p class=byline>By me</p><div class=body><p>{0}</p><p>{0}</p></div><p>The end.</p></main>", "Title By me {0} {0} The end."),
    ("<body><div class=top><a href=x>Home</a></div><div class=post><h1>Title</h1><div class=body><p>{0}</p><p>{0}</p></div><p>The end.</p></div>"
     "<footer>x</footer></body>", "Title {0} {0} The end."),
    ("<body><div class=text><p>Short text.</p></div><div class=comment-section><p>{0}</p></div></body>", "Short text."),
])
def test_articles_stay_whole(page, text):
    assert page_text.main_text(page.format(PARTS)) == text.format(PARTS)


@pytest.mark.parametrize("name", """
    comments-list user-comments comment-section reader-comments site-footer ad-slot sidebar-left newsletter-signup top-nav main-menu related-posts
""".split())
def test_names_of_surroundings(name):
    other = f"<div class={name}><p>Other words of some length, written by someone else than the author.</p></div>"
    assert page_text.main_text(f"<body><div class=x><p>{PARTS}</p><p>{PARTS}</p></div>{other}</body>") == f"{PARTS} {PARTS}"
    assert page_text.main_text(f"<body><article><p>{PARTS}</p>{other}<p>End.</p></article></body>") == f"{PARTS} End."


def test_deep_pages_take_linear_time():
    start = time.process_time()
    assert page_text.main_text("<div>" * 100_000 + PARTS + "</span></p></x>" * 50_000) == PARTS
    assert time.process_time() - start < 30


def test_page_rows(spark):
    pages = spark.createDataFrame([(1, "u", None, "x"), (2, None, "<p>é</p>", "y"), (2, None, "<p>é</p>", "y")],
                                  "page_id long, url string, html string, text string")
    assert sorted(map(tuple, page_text.page_texts(pages).collect())) == [(1, "u", "", 0), (2, None, "é", 1), (2, None, "é", 1)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_rollup_follows_changes(spark, tmp_dir):
    schema = "doc_id long, revision long, deleted boolean, source string, lang string, text string"
    batches = {
        "b1": [(1, 1, False, "s", "en", "one two"), (2, 1, None, "s", "en", "three"), (2, 1, None, "s", "en", "three"),
               (3, 1, False, None, None, None), (None, 1, False, "s", "en", "lost")],
        "b2": [(1, 3, False, "t", "en", "one two three"), (2, 2, True, "s", "en", None), (4, 1, True, "s", "en", "gone")],
        "late": [(1, 2, False, "u", "en", "an older revision")],
    }
    rollup = TokenRollup(spark, tmp_dir + "/rollup", "byte_bpe_50k")
    assert rollup.totals().count() == 0
    done = [rollup.commit(name, spark.createDataFrame(batches[name], schema)) for name in ("b1", "b1", "b2", "late", "b2")]
    assert done == [True, False, True, True, False]
    assert sorted(map(tuple, rollup.totals().collect()), key=str) == [("t", "en", "byte_bpe_50k", 1, 3), (None, None, "byte_bpe_50k", 1, 0)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs vocabulary files")
def test_a_broken_commit_can_be_repeated(spark, tmp_dir, monkeypatch):
    changes = spark.createDataFrame([(1, 1, False, "s", "en", "one two")],
                                    "doc_id long, revision long, deleted boolean, source string, lang string, text string")
    rollup = TokenRollup(spark, tmp_dir + "/rollup", "byte_bpe_50k")
    assert rollup.commit("first", changes.withColumn("doc_id", changes.doc_id + 1))
    with monkeypatch.context() as broken:
        broken.setattr(spark, "createDataFrame", lambda *_: os.makedirs(tmp_dir + "/rollup/commits/broken") or 1 / 0)
        with pytest.raises(ZeroDivisionError):
            rollup.commit("a/b 1", changes)
    assert rollup.commit("a/b 1", changes) and not rollup.commit("a/b 1", changes)
    assert [r.tokens for r in rollup.totals().collect()] == [4]


def test_one_batch_under_two_tokenizers(spark, tmp_dir):
    changes = spark.createDataFrame([(1, 1, False, "s", "en", 5)], "doc_id long, revision long, deleted boolean, source string, lang string, tokens int")
    first, second = (TokenRollup(spark, tmp_dir + "/rollup", name) for name in ("old", "new"))
    assert [first.commit("b", changes), second.commit("b", changes), first.commit("b", changes), second.commit("b", changes)] == [True, True, False, False]
    assert sorted(map(tuple, second.totals().collect())) == [("s", "en", "new", 1, 5), ("s", "en", "old", 1, 5)]


def test_counts_made_before_need_no_text(spark, tmp_dir):
    schema = "doc_id long, revision long, deleted boolean, source string, lang string, tokens int"
    rollup = TokenRollup(spark, tmp_dir + "/rollup", "byte_bpe_50k")
    rollup.commit("b1", spark.createDataFrame([(1, 1, False, "s", "en", 5), (2, 1, None, "s", "en", None), (3, 1, True, "s", "en", 7)], schema))
    rollup.commit("b2", spark.createDataFrame([(1, 2, False, "s", "en", 4), (2, 2, True, "s", "en", 9)], schema))
    assert [(r.documents, r.tokens) for r in rollup.totals().collect()] == [(1, 4)]
