import base64
import hashlib
import time

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import html_text, vector_search, warc
from tessera.session import checkpoint, new_run_dir

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head>
<body class="has-sidebar"><div id="cookie-notice">We use cookies and like them very much indeed.</div><header><a href="/">Site</a></header>
<nav><ul><li><a href=x>Home<li><a href=y>News</ul></nav>%s<section class="comments"><p>First! A long comment by a reader who liked the story.</p></section>
<aside>Related stories</aside><form><label>Mail</label><input></form><footer>&copy; 2020</footer></body></html>"""
STORY = "<h1>A  title</h1><p>A first paragraph &amp; more <b>text</b>,<br>on two lines.<p>Yes.</p><div class=ad>Buy now</div><ul><li>One<li>Two</ul>"
TEXT = "A title\nA first paragraph & more text, on two lines.\nYes.\nOne\nTwo"


def test_main_text_with_and_without_article_element():
    # Made-up pages.
    assert html_text.main_text(PAGE % f"<article>{STORY}</article>") == TEXT
    assert html_text.main_text(PAGE % f"<div id=story>{STORY}</div>") == TEXT
    assert [html_text.main_text(x) for x in (None, "", "<nav>Menu</nav>", "plain   words", "<p>a <")] == ["", "", "", "plain words", "a <"]


def test_main_text_keeps_title_and_short_sections_beside_the_story():
    # Made-up pages.
    story = " ".join(["A long sentence of the story that goes on for a while."] * 40)
    assert html_text.main_text(f"<body><h1>Title</h1><div>{story}</div></body>") == f"Title\n{story}"
    parts = ["Title", "A short introduction.", *[story] * 6, "Last section", "Thanks.", "The end."]
    first, *rest = parts
    page = f"<h1>{first}</h1><div><p>{rest[0]}</p></div><div>{''.join(f'<p>{x}</p>' for x in rest[1:7])}</div><div><h2>{rest[7]}</h2><p>{rest[8]}</p></div><div>{rest[9]}</div>"
    assert html_text.main_text(f"<body><nav>Menu</nav>{page}<footer>Imprint</footer></body>") == "\n".join(parts)


def test_main_text_keeps_sections_named_like_menus():
    # Made-up page.
    page = """<h1>Paper</h1><p>We study a question and give an answer.</p><h2 id="related-work">Related work</h2><p>Others came first.</p>
    <h2 id="search">Search</h2><p>We look at all <a href="#1">[1]</a> states.</p><section id="discussion"><h2>Discussion</h2><p>The results agree with theory.</p></section>
    <div class="share"><span>Share</span> <a href="x">by mail</a> <a href="y">as a link</a></div><div class="related"><h3>More</h3><ul><li><a href="z">Another long title of a paper</a></li></ul></div>"""
    text = ["Paper", "We study a question and give an answer.", "Related work", "Others came first.", "Search", "We look at all [1] states.", "Discussion", "The results agree with theory."]
    for around in ("article", "div"):
        assert html_text.main_text(f"<body><{around}>{page}</{around}></body>").split("\n") == text


def test_main_text_leaves_out_menus_without_telling_names():
    # Made-up page.
    names = ("Home", "News", "World", "Sport", "Culture", "Science", "Travel", "About us")
    links = "".join(f'<li><a href="/{x}">{x} and more</a></li>' for x in names)
    story = " ".join(["A long sentence of the story that goes on for a while."] * 40)
    for attributes in ("", ' class="x1"', ' class="menu"'):
        for menu in (f"<div{attributes}><ul>{links}</ul></div>", f"<div{attributes}><h3>More</h3>{links}</div>"):
            for page in (f"{menu}<h1>Title</h1><p>{story}</p><p>Short end</p>", f"<h1>Title</h1><p>{story}</p><p>Short end</p>{menu}"):
                assert html_text.main_text(f"<body>{page}</body>") == f"Title\n{story}\nShort end"
    # Links between dense lines belong to the story.
    page = f'<h1>Title</h1><p>{story}</p><div><a href="x">The whole report</a></div><p>{story}</p>'
    assert html_text.main_text(f"<body>{page}</body>") == f"Title\n{story}\nThe whole report\n{story}"


def test_main_text_of_damaged_and_deep_pages():
    # Made-up pages of 400,000 characters; each takes minutes if time grows with the square of the length.
    begin = time.monotonic()
    for part in ("<a ", '<a x="', "<a x='y' ", "<!-- x> ", "<![CDATA[ >", "<div>", "<div></p>", "<ul><li>", "<title>"):
        text = html_text.main_text("<p>A story.</p>" + part * (400_000 // len(part)))
        assert text == "A story."
    assert time.monotonic() - begin < 60


def test_main_texts_of_a_table_with_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, "<p>One</p>"), (1, None, "<p>One</p>"), (None, "u", None), (2, "u", "")], "page_id long, url string, html string").withColumn("text", F.lit("odd"))
    found = pages.select("page_id", html_text.extract("html").alias("main")).collect()
    assert sorted((r.page_id or 0, r.main) for r in found) == [(0, ""), (1, "One"), (1, "One"), (2, "")]
    assert pages.limit(0).select(html_text.extract("html")).count() == 0


def test_archives_store_equal_payloads_once(spark):
    rows = [(1, "http://a/ b\r\nX: y", "same"), (2, None, "same"), (3, "http://c", "other é"), (4, "http://d", None), (5, "http://e", ""), (None, "http://f", "same"), (7, "http://g", "x\r\n\r\ny" * 9999)]
    pages = spark.createDataFrame([(*r, "odd") for r in rows], "page_id long, url string, html string, digest string")
    for least, expected in ((0, {1: 2, 2: None, 3: None, 4: 5, 5: None, None: None, 7: None}), (5, dict.fromkeys([1, 2, 3, 4, 5, None, 7]))):
        files = checkpoint(warc.write_archives(pages, new_run_dir(spark, "archives"), min_bytes=least))
        found = {r.page_id: r for r in warc.read_archives(files).collect()}
        assert {k: r.refers_to for k, r in found.items()} == expected
        assert all(r.record_type == ("response" if r.refers_to is None else "revisit") for r in found.values())
        assert all(found[i].payload_bytes == len((html or "").encode()) and found[i].payload_digest == base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode() for i, _, html in rows)
    empty = checkpoint(warc.write_archives(pages.limit(0), new_run_dir(spark, "archives")))
    assert warc.read_archives(empty).count() == 0


def test_nearest_vectors_against_all(spark):
    draw = np.random.default_rng(5)
    table = draw.normal(size=(1500, 24)) + 3 * draw.normal(size=(15, 24))[np.arange(1500) % 15]
    table[100:400] = table[100]  # one vector that many rows share
    rows = [(i, v.tolist()) for i, v in enumerate(table)]
    rows += [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [1.0]), (2004, [None] * 24)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5, block_rows=400).collect()
    norms, hits = np.sqrt((table**2).sum(axis=1)), 0
    for q in range(0, 1500, 50):
        score = (table * table[q]).sum(axis=1) / (norms * norms[q])
        score[q] = -2
        best = np.lexsort((np.arange(1500), -score))[:5].tolist()
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5] and all(r.score == score[r.vec_id] for r in mine)
        hits += len({r.vec_id for r in mine} & set(best))
    assert len(found) == 150 and hits / 150 >= 0.9
    few = vectors.where("vec_id < 3")
    assert vector_search.nearest(few, few.where(F.col("vec_id") == 0), k=5).count() == 2
    assert vector_search.nearest(few.limit(0), few, k=5).count() == 0


def test_nearest_vectors_behind_many_copies(spark):
    draw = np.random.default_rng(7)
    table = draw.normal(size=(3000, 8))
    table[:1000] = table[0]  # the copies come first
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<double>").coalesce(1)
    asked = np.arange(1001, 3000, 21)
    found = vector_search.nearest(vectors, vectors.where("vec_id > 1000 and (vec_id - 1001) % 21 = 0"), k=5).collect()
    unit = table / np.sqrt((table**2).sum(axis=1, keepdims=True))
    hits = 0
    for q in asked:
        score = unit @ unit[q]
        score[q] = -2
        hits += len({r.vec_id for r in found if r.query_id == q} & set(np.lexsort((np.arange(3000), -score))[:5].tolist()))
    assert hits / (5 * len(asked)) >= 0.95
