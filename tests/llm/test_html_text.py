import re

from pyspark.sql import functions as F

from codegauge.llm.html_text import extract_main_text, page_texts

# pages made up for the tests
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body class="has-sidebar">
<header>Site</header><nav><a href=/>Home</a></nav><form><div>{body}</div></form><div class="cookie-notice">Cookies!</div>
<section id="comments"><p>First!</p></section><footer>&copy; 2026</footer></body></html>"""


def texts(spark, pages):
    df = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(pages)], "page_id bigint, url string, html string")
    return [r.text for r in extract_main_text(df.withColumn("template", F.lit(1)).withColumn("host", F.lit(1))).orderBy("page_id").collect()]


def test_article_and_odd_pages(spark):
    article = "<article><h1>A &amp; B</h1><p><b>one\n two<br>three<p>f&uuml;r<ul><li>x<li>y</ul><aside>ad</aside><pre> z </pre></article>"
    deep = "<div>" * 5000 + "deep" + "</div>" * 5000
    pages = [PAGE.format(body=article), None, "", "plain < text", "<p>open", deep, "<article class=comment>no</article><main>yes</main>", "</div><![x<!-- a", "<p>same"]
    assert texts(spark, [(None, p) for p in pages]) == [
        "A & B\none two three\nfür\nx\ny\nz", "", "", "plain < text", "open", "deep", "yes", texts(spark, [(None, pages[7])])[0], "same"]


def test_text_behind_deep_elements_stays(spark):
    page = lambda i, n: "<div><article>" + "<div>" * n + f"in {i}" + "</div>" * n + f"<p>the rest of {i}</p><p>Read on</p></article></div><p>beside</p>"
    assert texts(spark, [(None, page(1, 200)), (None, page(2, 20_000))]) == ["in 1\nthe rest of 1\nRead on", "in 2\nthe rest of 2\nRead on"]
    assert texts(spark, [("http://a.example", page(i, 3_000)) for i in range(4)]) == [f"in {i}\nthe rest of {i}" for i in range(4)]
    assert texts(spark, [(None, "<p><table>" + "<div>x" * 50_000)])[0].count("x") == 50_000


def test_template_of_a_host_goes(spark):
    page = "<div><p>Welcome to our site</p></div><div><p>Story {0} is about number {0}</p><p>and more of {0}</p><p>Read on every day</p></div>"
    pages = [("https://a.example/x", page.format(i)) for i in range(5)] + [("http://b.example", page.format(9))] + [("https://c.example/", page.format(7))] * 4
    got = texts(spark, pages)
    assert got[:5] == [f"Story {i} is about number {i}\nand more of {i}" for i in range(5)]
    assert all(t.startswith("Welcome") and t.endswith("every day") for t in got[5:])


def test_all_pages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    html = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    import html as entities
    for r in page_texts(spark, folder).collect():
        article = re.search("(?s)<article>(.*)</article>", html[r.page_id])[1]
        parts = [" ".join(entities.unescape(re.sub("<[^>]*>", " ", p)).split()) for p in re.split("<p>|</h1>|</p>", article)]
        assert r.text == "\n".join(p for p in parts if p) and r.n_chars == len(r.text)
