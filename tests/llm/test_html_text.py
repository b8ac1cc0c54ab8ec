"""Main text of web pages that the tests make up, from several templates."""

from lotbook.llm.html_text import host_paths, main_texts

TEXT = "A first paragraph of the article, long enough to count.", "Second & last <one>, with a link inside."


def _news(k, first=TEXT[0], comments=""):
    """A page with everything around the article that sites put there."""
    return f"""<!doctype html><html><head><title>No</title><style>p > a {{x}}</style></head><body class="has-sidebar">
<header class=site-header><h1>The Site</h1></header><nav><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></nav>
<div class="cookie-notice">We use cookies. <button>Fine</button></div>
<div id="page-{k}" class="content post-{k}"><h1>Title {k}</h1><p>{first}
<div class="ad-slot">Buy now!</div><p>Second &amp; last &lt;one&gt;,<br>with a <a href="x">link</a>&#32;inside.</p>
<script>document.write("<p>never</p>")</script><form><label>Mail</label><input><button>Send</button></form>
<ul><li><a href=1>More one</a></li><li><a href=2>More two</a></li><li><a href=3>More three</a></li></ul></div>
<div class="talk">{comments}</div>
<aside>Side</aside><section id="comments"><p>{"Nice article! " * 60}</p></section><footer>&copy; Site</footer></body></html>"""


def test_main_text_of_several_templates(spark):
    reader = "<p>" + "An unmarked remark of a reader that is longer than the article. " * 9 + "</p>"
    pages = [(k, f"https://news.example.com/{k}", _news(k)) for k in range(5)]
    pages += [
        (10, "https://NEWS.example.com/10", _news(10, comments=reader)),     # only the other pages tell where the article is
        (11, "http://one.example.org/", "<table><tr><td>Cell one<td>Cell  two</table>"),
        (12, "http://two.example.org/", "<form action=x><div><h1>All in a form</h1><p>" + TEXT[0] + "</div></form>"),
        (13, None, "plain &nbsp; text\n only &amp without end"),
        (14, None, None), (15, "", ""), (16, "x", "<nav>Menu</nav><p hidden>gone</p>"),
        (17, "http://three.example.org/", "<p>open <b>tags <i>everywhere<p>next<script>unclosed <p>x"),
        (18, "http://four.example.org/", "<div>" * 3000 + "deep" + "</div>" * 10)]
    docs = spark.createDataFrame([*[(*p, "own") for p in pages], (*pages[0], "own")], "page_id long, url string, html string, text string")
    rows = main_texts(docs).collect()
    found = {r.page_id: r.text for r in rows}
    assert len(rows) == len(pages) + 1 and found[10] == found[1].replace("Title 1", "Title 10")
    for k in range(5):
        assert found[k] == "\n".join([f"Title {k}", *TEXT])
    assert found[11] == "Cell one\nCell two"
    assert found[12] == "All in a form\n" + TEXT[0]
    assert found[13] == "plain text only & without end"
    assert (found[14], found[15], found[16]) == ("", "", "")
    assert found[17] == "open tags everywhere\nnext"
    assert found[18] == "deep"
    paths = {r.host: (r.path, r.votes) for r in host_paths(docs).collect()}
    assert paths["news.example.com"] == ("html.body/div.content.post".replace("html.body", "html/body.has-sidebar"), 6)
    assert main_texts(docs.limit(0)).count() == 0
