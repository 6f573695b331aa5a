from trigon.llm.page_templates import main_texts

ARTICLE = "<p>First &amp; best</p><p>Second\n  line</p>"
TEXT = "First & best\nSecond line"


# Page layouts made up for the test.
LAYOUTS = {
    "class names that only mention a sidebar or comments": f'<main class="content with-sidebar"><article class="post comments-open">{ARTICLE}</article></main>',
    "a frame around the page": f'<div class="page has-sidebar"><article>{ARTICLE}</article><div class="sidebar">Tags</div></div>',
    "drawings that are closed at once": f"<article><svg/>{ARTICLE}<svg width='3' /></article><footer>Imprint</footer>",
    "drawings with an end": f"<article><svg><text>Logo</text></svg>{ARTICLE}</article>",
    "articles that are comments": f'<article>{ARTICLE}</article><section class="comments"><article><p>I agree</p></article></section>',
    "articles in an aside": "<aside><article>Read this too</article></aside><main><header>First &amp; best</header><p>Second line</p></main>",
    "comments inside the article": f'<article>{ARTICLE}<article class="comment">No!</article></article>',
    "open elements and broken marks": f"<nav><a href='>'>Home</a></nav><article>{ARTICLE}<script>if (a < b) '</p>'",
}


def read(spark, pages, **options):
    frame = spark.createDataFrame([(i, url, html, "x", 1) for i, url, html in pages], "page_id long, url string, html string, host string, text int")
    return sorted(((r.page_id, r.url, r.text) for r in main_texts(frame, **options).collect()), key=str)


def test_layouts(spark):
    got = read(spark, [(i, f"https://site{i}.example/a", html) for i, html in enumerate(LAYOUTS.values())])
    assert dict(zip(LAYOUTS, (text for *_, text in got))) == dict.fromkeys(LAYOUTS, TEXT)


def test_what_fills_a_place_of_its_own_on_all_pages_of_a_host_is_left_out(spark):
    page = "<div class='top'><p>Welcome to our site</p></div><div><h1>Title {0}</h1><p>Text {0}</p></div><div class='end'><p>All rights reserved</p></div>"
    got = read(spark, [(i, f"https://one.example/{i}", page.format(i)) for i in range(9)] + [(9, "https://two.example/", page.format(9))])
    assert [text for *_, text in got[:9]] == [f"Title {i}\nText {i}" for i in range(9)]
    assert got[9][2] == "Welcome to our site\nTitle 9\nText 9\nAll rights reserved"


def test_odd_pages(spark):
    long = "<article>" + "word " * 50_000 + "</article>"
    pages = [(1, None, None), (2, "", ""), (3, "x", long), (3, "x", long), (4, None, "<article>")]
    assert read(spark, pages) == sorted([(1, None, ""), (2, "", ""), (3, "x", ("word " * 50_000).strip()), (3, "x", ("word " * 50_000).strip()), (4, None, "")], key=str)
    assert read(spark, []) == []
