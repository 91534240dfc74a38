"""Shards, archives, page texts, languages and toxicity on small tables and held-out rows."""

import base64
import hashlib
import os
import re
import zlib
from html import unescape
from pathlib import Path

import numpy as np
import pytest

from millrace.llm import queries, warc
from millrace.llm.extraction import extract, extract_pages, infer_wrapper, main_element
from millrace.llm.language import UNDETERMINED, LanguageModel, build_dictionaries
from millrace.llm.sharding import first_map, measure, rebalance, shard_by_bytes, slot_totals
from millrace.llm.toxicity import ToxicityModel, score_texts
from millrace.llm.warc import archive_pages, parse_record, record


def folder(scale):
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def test_shards_are_even_and_numbered_without_gaps(spark):
    rows = shard_by_bytes(spark.read.parquet(f"{folder('odd')}/documents.parquet"), 12).collect()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder('odd')}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    shards = {}
    for row in rows:
        text = (texts[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
        shards.setdefault(row["shard"], []).append(row)
    assert all(sorted(r["slot"] for r in s) == [*range(len(s))] for s in shards.values())
    loads = [sum(r["size"] for r in s) for s in shards.values()]
    assert len(loads) == 12 and max(loads) < 1.02 * min(loads)


def test_adding_a_shard_moves_few_slots(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "repeat('x', cast(id % 50 as int)) as text")
    totals = slot_totals(measure(docs, slots=512)).cache()
    before = rebalance(first_map(spark, 8, slots=512), totals, 8).cache()
    after = rebalance(before, totals, 9)
    moved = before.join(after.withColumnRenamed("shard", "now"), "virtual_slot").where("shard != now").count()
    assert before.count() == after.count() == 512 and after.select("shard").distinct().count() == 9
    assert moved < 512 // 3


def test_archives_return_every_page(spark):
    # Made-up pages: copies, NULLs, an empty page, odd URLs, repeated URLs.
    pages = [(1, "http://a.example/x", "<p>é</p>"), (2, "http://a.example/x", "<p>é</p>"), (3, None, None), (4, "", ""),
             (5, "https://WWW.b.example:80/?q=1#f", "x\r\n\r\ny"), (6, "nonsense\n", "<p>é</p>")]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    rows = {r["page_id"]: r for r in archive_pages(frame).collect()}
    first = {}
    for page, _, html in pages:
        payload = (html or "").encode()
        origin = first.setdefault(payload, page)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        kind = ("response", None) if origin == page else ("revisit", origin)
        assert tuple(rows[page])[1:] == (len(payload), digest, *kind)
    assert archive_pages(frame.limit(0)).count() == 0


def test_archives_keep_payloads_of_repeated_and_missing_keys(spark):
    # Made-up pages: two payloads under one key and URL, an equal row, NULL keys with and without a copy that has one.
    pages = [(1, "http://a.example/", "A"), (2, "http://a.example/", "A"), (2, "http://a.example/", "BBBB"), (3, None, "BBBB"),
             (2, "http://a.example/", "BBBB"), (None, "http://a.example/", "A"), (None, None, "only"), (None, None, "only")]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    found = sorted((tuple(r)[:2] + tuple(r)[3:] for r in archive_pages(frame).collect()), key=str)
    assert found == sorted([(1, 1, "response", None), (2, 1, "revisit", 1), (2, 4, "response", None), (2, 4, "response", None),
                            (3, 4, "revisit", 2), (None, 1, "revisit", 1), (None, 4, "response", None),
                            (None, 4, "response", None)], key=str)


def test_lookups_cross_blocks_and_parts(tmp_path, spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_ENTRIES", 2)
    captures = spark.createDataFrame([(f"k{i // 5}", i // 5, "x", i, 1) for i in range(40)], warc.CAPTURES).coalesce(1)
    archive = warc.Archive(str(tmp_path), warc.write_index(captures, str(tmp_path)))
    for i in range(8):
        assert sorted(e[3] for e in archive.find(f"k{i}", i)) == [*range(5 * i, 5 * i + 5)]
        assert not [*archive.find(f"k{i}", i + 1)]
    assert not [*archive.find("a", 0)] and not [*archive.find("z", 0)]


def test_records_keep_payloads_with_blank_lines():
    fields, http, payload = parse_record(record(7, "http://a.example/", b"a\r\n\r\nb", None, "2025-01-01T00:00:00Z"))
    assert payload == b"a\r\n\r\nb" and http["Content-Length"] == "6" and fields["WARC-Record-ID"].startswith("<urn:page:7:")


def test_page_texts_without_surroundings():
    # A made-up page with unclosed tags and everything that is not main text.
    page = """<html><body><header>Site</header><div class="cookie-notice">We use cookies</div><div id=wrap>
        <div class='sidebar'>x<ul><li>1<li>2</ul></div><div class="post-content"><h2>T &amp; t</h2>Intro <b>bo</b>ld<br>next
        <script>var t = "</p>";</script><p>One<p>Two &nbsp; x<ul><li>a<li>b</ul><form>mail<input></form>
        <div class="comments"><p>first!</p></div></div></div><footer>f</footer>"""
    assert extract(page, None) == "T & t\nIntro bold next\nOne\nTwo x\na\nb"
    assert [extract(p, None) for p in (None, "", "plain", "<nav>x</nav>", "<div><p>a</p><p>b</div>")] == ["", "", "plain", "", "a\nb"]


def test_wrapper_generalises_over_pages():
    pages = ["<body><nav><a>m</a></nav><article><p>one</p></article></body>",
             "<body><nav><a>m</a></nav><article><h1>t</h1><p>two</p><p>three</p></article><footer>f</footer></body>"]
    wrapper = infer_wrapper(pages)
    assert wrapper.expression() == ("(<page>(<body>(<nav>m</>)(<article>(<h1>#text</>)?(<p>#text</>)+</>)(<footer>f</>)?</>)</>)"
                                    .replace("<h1>#text", "<h1>t"))
    assert main_element(wrapper)[-1] == "article"


def test_main_text_is_whole_without_telling_names():
    # Made-up pages.
    body = "<h1{}>Title</h1><p>first part of it</p><p>second part of it</p><ul><li>a point</ul><blockquote>a quote</blockquote>"
    whole = "Title\nfirst part of it\nsecond part of it\na point\na quote"
    assert extract(f"<body>{body.format('')}</body>") == whole
    assert extract(f"<body><div>{body.format(' class=post-title')}</div></body>") == whole
    teasers = "<article class=card>one</article><article class=card>two</article>"
    assert extract(f"<body><main>{body.format('')}{teasers}</main></body>") == f"{whole}\none\ntwo"


def test_wrappers_named_like_asides_keep_their_text():
    # Made-up pages.
    inner = "<div class=sidebar>links</div><div><h1>Title</h1><p>the article itself</p></div><div class=comments>a long reply to it</div>"
    for start, end in (("<body class='single has-sidebar'>", "</body>"), ("<body><div class='page header-fixed'>", "</div></body>"),
                       ("<body><form id=aspnetForm>", "</form></body>"), ("<body><form><div class='page header-fixed'>", "</div></form></body>")):
        assert extract(start + inner + end) == "Title\nthe article itself"


def test_each_template_of_a_host_has_its_own_wrapper(spark):
    # Made-up pages: many articles in div.content, and a few in section.long beside a small div.content box.
    pages = [f"<body><div class=content><p>story {i}</p><p>Read on</p><h6>Printed by us</h6></div></body>" for i in range(40)]
    pages += [f"<body><section class=long><p>{f'report {i} ' * 20}</p></section><div class=content>box</div></body>" for i in range(4)]
    frame = spark.createDataFrame([(i, "http://a.example/x", p) for i, p in enumerate(pages)], "page_id int, url string, html string")
    texts = {r["page_id"]: r["text"] for r in extract_pages(frame).collect()}
    assert [texts[i] for i in range(40)] == [f"story {i}\nRead on\nPrinted by us" for i in range(40)]
    assert all(f"report {i}" in texts[40 + i] for i in range(4))


def test_article_text_that_siblings_repeat_is_kept(spark):
    # Made-up pages: a heading that all have, the same press release on all, and titles in headers of the article.
    release = "the same long press release " * 9
    kinds = {
        "summary": "<article><h2>Summary</h2><p>story {i}</p></article>",
        "release": "<div class=content><p>" + release + "</p></div><div class=box>{i}</div>",
        "header": "<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>story {i}</p></article>",
        "named": "<article><div class=article-header><h1>Title</h1></div><div class=share>x</div><p>story {i}</p></article>",
    }
    pages = [(f"http://{kind}.example/{i}", f"<body>{html.format(i=i)}</body>") for kind, html in kinds.items() for i in range(6)]
    texts = {r["url"]: r["text"] for r in extract_pages(spark.createDataFrame(
        [(None, *page) for page in pages], "page_id bigint, url string, html string")).collect()}
    for i in range(6):
        assert texts[f"http://summary.example/{i}"] == f"Summary\nstory {i}"
        assert texts[f"http://release.example/{i}"].startswith(release.strip())
        assert texts[f"http://header.example/{i}"] == texts[f"http://named.example/{i}"] == f"Title\nstory {i}"


def test_token_streams_align_to_optional_and_repeated_groups():
    pages = ["<dl><dt>a<dd>1</dl>", "<dl><dt>b<dd>2<dt>c<dd>3</dl><hr><pre>x</pre>"]
    expected = "(<page>(<dl>((<dt>#text</>)(<dd>#text</>))+</>)(<pre>x</>)?</>)"
    assert infer_wrapper(pages).expression() == infer_wrapper(pages[::-1]).expression() == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_texts_equal_their_articles(spark, scale):
    pages = {r["page_id"]: r["html"] or "" for r in spark.read.parquet(f"{folder(scale)}/pages.parquet").collect()}
    rows = queries.page_texts(spark, folder(scale)).collect()
    assert len(rows) == len(pages)
    for row in rows:
        article = re.search(r"<article>(.*?)</article>", pages[row["page_id"]], re.S)
        if article:
            assert "".join(row["text"].split()) == "".join(unescape(re.sub(r"<[^>]*>", "", article[1])).split())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_languages_of_held_out_documents(spark, scale):
    truth = {r["doc_id"]: r for r in spark.read.parquet(f"{folder(scale)}/documents.parquet").collect()}
    rows = queries.document_languages(spark, folder(scale)).collect()
    assert len(rows) == len(truth)
    held = [r for r in rows if r["held_out"] and truth[r["doc_id"]]["lang"] and truth[r["doc_id"]]["text"]]
    assert sum(r["lang_pred"] == truth[r["doc_id"]]["lang"] for r in held) > 0.93 * len(held)
    assert all(r["lang_pred"] == UNDETERMINED for r in rows if truth[r["doc_id"]]["text"] is None)


def test_texts_without_letters_have_no_language():
    model = LanguageModel(build_dictionaries({"x": ["some words of one language"] * 3, "y": ["ganz andere dinge hier"] * 3}))
    assert [model.predict(t)[0] for t in (None, "", "12 + 3!", "andere dinge")] == [UNDETERMINED] * 3 + ["y"]


def test_misspelt_insults_score_high_in_long_texts():
    # Made-up training texts: one invented insult among harmless words.
    calm = ["the river runs past the old mill and the quiet garden", "we walked along the shore until evening"] * 40
    rude = [t + " you absolute blorfface " + t for t in calm]
    model = ToxicityModel().fit(calm + rude, np.array([0] * 80 + [1] * 80), steps=300)
    model.base_rate = 0.1
    scores = score_texts([calm[0] * 50, calm[0] * 50 + " blorffaces " + calm[1] * 50, "", " "], *model.table(), model.base_rate)
    assert scores[0] < 0.3 < scores[1] and scores[2] == scores[3] == 0.1


def test_toxic_documents_held_out(spark):
    truth = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{folder('sf0.1')}/labels.parquet").collect()}
    rows = [r for r in queries.document_toxicity(spark, folder("sf0.1")).collect() if r["held_out"] and r["doc_id"] in truth]
    caught = [r["predicted"] for r in rows if truth[r["doc_id"]] == 1]
    assert sum(caught) > 0.9 * len(caught)
    assert sum(r["predicted"] for r in rows if truth[r["doc_id"]] == 0) < 0.03 * len(rows)
