"""Page text and nearest vectors on small, odd rows made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from riskloom.llm import neighbours, page_text

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav>
<div class="cookie notice">We use cookies</div><article><h1>A  &amp; B</h1><p>First <b>bold</b><br>line %d<p>Second</p>
<form><input>Mail</form></article><aside>More</aside><div id="comments"><p>Nice!</p></div>
<script>var t="<p>no</p>";</script><footer>&copy; us</footer></body></html>"""


def test_page_text(spark):
    rows = [(i, f"https://www.example.org/{i}", PAGE % i, 1) for i in range(5)]
    rows += [(5, None, None, 1), (6, "https://b.example.org/", "", 1), (7, "https://c.example.org/", "<p>Only this", 1), rows[0]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(pages).collect()}
    assert [found[i] for i in range(5)] == [f"A & B\nFirst bold line {i}\nSecond" for i in range(5)]
    assert (found[5], found[6], found[7]) == ("", "", "Only this")
    assert page_text.extract_text(pages.limit(0)).count() == 0


def texts_of(spark, pages):
    """Text of each page of one host."""
    rows = [(i, f"https://www.example.org/{i}", page) for i, page in enumerate(pages)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r["text"] for r in found.orderBy("page_id").collect()]


def test_headline_and_lead_beside_an_inner_container_stay(spark):
    inner = "<h1>Head {0}</h1><p>Lead {0}</p><div class='entry-content'><p>Long text number {0} of the page</p></div>"
    whole = [f"Head {i}\nLead {i}\nLong text number {i} of the page" for i in range(5)]
    for around in ("<body><article>{}</article></body>", "<body><div>{}</div></body>"):
        assert texts_of(spark, [around.format(inner.format(i)) for i in range(5)]) == whole


def test_names_of_containers_take_no_article_text(spark):
    text = "<p>Text number {0} of this page</p>"
    around = [f"<body class='no-sidebar'>{text}</body>", f"<body class='sidebar'><div class='layout with-sidebar'>{text}</div></body>",
              f"<div class='sidebar'>{text}</div>", f"<form>{text}</form>", f"<article><section id='related-work'>{text}</section></article>"]
    for page in around:
        page += "<div class='share'>Send {0}</div><nav>Home</nav>"
        assert texts_of(spark, [page.format(i) for i in range(4)]) == [f"Text number {i} of this page" for i in range(4)]


def test_template_texts_around_the_slots_are_left_out(spark):
    legal = "<div class='legal'><p>All rights are reserved by the owner of this site.</p></div>"
    pages = [f"<div><div class='top'>Site</div><h1>Head {i}</h1><div><p>{'Text ' * 20}{i}</p></div>{legal}</div>" for i in range(4)]
    assert texts_of(spark, pages) == [f"Head {i}\n{'Text ' * 20}{i}" for i in range(4)]
    # Copies of one page make no template, nor do two pages.
    assert texts_of(spark, [f"<div><p>Same text</p></div><!-- {i} -->" for i in range(4)]) == ["Same text"] * 4
    assert texts_of(spark, [f"<p>Text {i}</p><div>Bye</div>" for i in range(2)]) == [f"Text {i}\nBye" for i in range(2)]


def test_article_text_stays_though_pages_repeat_it(spark):
    text = "The same long text stands on all pages of this host, below a headline of its own."
    assert texts_of(spark, [f"<h1>Head {i}</h1><div><p>{text}</p></div>" for i in range(4)]) == [f"Head {i}\n{text}" for i in range(4)]
    for tag in ("article", "div"):
        recipes = [f"<{tag}><h1>Dish {i}</h1><ul><li>Salt</li></ul><ul><li>Spice {i}</li></ul></{tag}>" for i in range(4)]
        assert texts_of(spark, recipes) == [f"Dish {i}\nSalt\nSpice {i}" for i in range(4)]


def test_header_of_a_page_goes_and_that_of_an_article_stays(spark):
    top = "<header><div>Site name</div><p>Slogan {0}</p></header>"
    for frame in ("<main><p>Text {0}</p></main>", "<p>Text {0}</p>"):
        assert texts_of(spark, [(top + frame).format(i) for i in range(4)]) == [f"Text {i}" for i in range(4)]
    inner = "<main><article><header><h1>Head {0}</h1></header><p>Text {0}</p></article><div>More {0}</div></main>"
    assert texts_of(spark, [(top + inner).format(i) for i in range(4)]) == [f"Head {i}\nText {i}" for i in range(4)]


def test_attributes_end_where_html_says(spark):
    page = """<p title=it's>Hello</p><p class="a"">you</p><p data-x='>' hidden>there</p><br/><a href=/x/>link</a> 1 < 2"""
    assert texts_of(spark, [page]) == ["Hello\nyou\nthere\nlink 1 < 2"]


def test_adverts_and_comments_known_by_part_of_a_name(spark):
    page = ("<article><h1>Head {0}</h1><div class='ad-slot'>Buy {0}</div><p>Text number {0} of the page</p>"
            "<div class='comment-list'><p>Reader {0} agrees</p></div></article>")
    assert texts_of(spark, [page.format(i) for i in range(4)]) == [f"Head {i}\nText number {i} of the page" for i in range(4)]


def test_nearest_vectors_equal_brute_force_on_one_window(spark):
    rng = np.random.default_rng(3)
    vectors = [*rng.normal(size=(300, 12)).tolist()]
    vectors[40:60] = [vectors[10]] * 20
    odd = [None, [0.0] * 12, [float("nan")] * 12, [None] * 12, [1.0]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 50 == 0).orderBy("rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    unit = np.array(vectors)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    assert sorted(found) == [0, 50, 100, 150, 200, 250]
    for i, near in found.items():
        score = np.round(unit @ unit[i], 10)
        score[i] = -2
        assert near == np.lexsort((np.arange(300), -score))[:5].tolist()
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_vectors_of_another_length_leave_the_others_in(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.1]), (2, [0.0, 1.0]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.0, 0.5]), (5, [1.0] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.lit(True)).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in found] == [(0, 1), (0, 2), (1, 0), (1, 2), (2, 1), (2, 0), (3, 4), (4, 3)]


def test_nearest_vectors_equal_brute_force_on_a_large_table(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SENT_COMPONENTS", 10_000, raising=False)  # so that queries go in parts
    table = spark.range(40_000, numPartitions=4).select(
        F.col("id").alias("vec_id"), F.array(*(F.randn(i) for i in range(64))).alias("embedding"))
    unit = np.stack(table.orderBy("vec_id").toPandas()["embedding"].to_numpy())
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    found = neighbours.nearest(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").toPandas()
    score = unit[::100] @ unit.T
    score[np.arange(400), np.arange(400) * 100] = -2
    assert found["vec_id"].to_numpy().reshape(400, 5).tolist() == np.argsort(-score, axis=1)[:, :5].tolist()
