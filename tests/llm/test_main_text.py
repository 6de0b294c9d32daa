import pytest

from florin.llm.main_text import add_main_text, extract

LONG = "The article says that it is in the interest of all to read what was written by the people of the town."


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t = "</p>";</script></head><body>
        <header><a href="/">Home</a></header><nav><ul><li><a href="/a">A</a></li></ul></nav><div class="cookie-notice">{LONG}</div>
        <article><h1>Caf&eacute; &amp; more</h1><p><b>{LONG}<br><p>Short  one\n here</p><p>zzz qqq</article>
        <section id="comments"><p>{LONG}</p></section><form><p>{LONG}</p></form><aside>{LONG}</aside><footer>&copy; us</footer></body></html>"""
    assert extract(page) == f"Café & more\n\n{LONG}\n\nShort one here\n\nzzz qqq"


def test_open_blocks_follow_their_neighbours():
    links = '<p><a href="/x">one</a> <a href="/y">two</a></p>'
    page = f"<body>{links}<p>Menu</p>{links}<p>{LONG}</p><p>Short</p><p>{LONG}</p>{links}</body>"
    assert extract(page) == f"{LONG}\n\nShort\n\n{LONG}"


def test_articles_beside_the_main_text():
    body = f"<div><p>{LONG}</p><p>{LONG}</p></div>"
    assert extract(f'<body>{body}<article><a href="/next">Read the next one</a></article></body>') == f"{LONG}\n\n{LONG}"
    assert extract(f"<body>{body}<article><p>{LONG} I agree.</p></article></body>") == f"{LONG}\n\n{LONG}\n\n{LONG} I agree."
    assert extract(f"<body><p>{LONG}</p><article><p>{LONG}</p><p>{LONG}</p></article></body>") == f"{LONG}\n\n{LONG}"


def test_odd_pages(spark):
    assert [extract(x) for x in (None, "", "<", "<p", "<article>a &am", "<article>&#x41;&bogus;</p></article>")] == \
        ["", "", extract("<"), "", "a &am", "A&bogus;"]
    pages = spark.createDataFrame([(1, None, "old"), (None, "<article>x" + "<div>y" * 3000, "old")], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in add_main_text(pages).collect()}
    assert got == {1: "", None: "x" + "\n\ny" * 3000}
    assert add_main_text(pages.limit(0)).columns == ["page_id", "text"]


@pytest.mark.parametrize("layout", ['class="layout has-sidebar"', 'class="no-sidebar"', 'id="page" class="ad-free"', 'class="post social-media-guide"'])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_names_of_layouts_hide_no_article(layout, tag):
    inner = f'<nav>{LONG}</nav><{tag}><h2>Title</h2><p>{LONG}</p><p>{LONG}</p></{tag}><div class="site-footer">{LONG}</div>'
    comments = f'<div class="comment-list">{f"<p>{LONG}</p>" * 9}</div>' if tag == "article" else ""
    assert extract(f"<body><div {layout}>{inner}</div>{comments}</body>").endswith(f"{LONG}\n\n{LONG}")
    assert extract(f"<body><div {layout}>{inner}</div>{comments}</body>").count(LONG) == 2
