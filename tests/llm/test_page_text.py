"""Main text extraction on pages made up here."""

from pyspark.sql import functions as F

from tablekit.llm.page_text import extract_main_text, main_texts


def page(i, body, extra=""):
    return (f"<!DOCTYPE html><html><head><title>T{i}</title><style>p{{}}</style></head><body><header>Site</header><nav><ul><li><a href='/'>Home {i}</a>"
            f"</ul></nav><!-- x --><div class='ad'>Buy {i}</div><article><h1>Title {i}</h1>{body}</article>{extra}<footer>&copy; {i}</footer></body></html>")


def test_only_the_article_is_left():
    body = "<p><b>One &amp; two<br>three</b><p>Line\n  four<script>var t='</p>';</script><ul><li>a<li>b</ul><aside>Side</aside><div class='comments'>Nice!</div>"
    texts = main_texts([page(i, body + f"<p>End {i}") for i in range(5)] + [page(9, "<p>x</p>", "<form>Sign up</form>")])
    # Most of these articles share their body text. It is theirs all the same.
    assert texts[0] == "Title 0\nOne & two three\nLine four\na\nb\nEnd 0" and texts[5] == "Title 9\nx"
    assert main_texts([page(1, body)]) == ["Title 1\nOne & two three\nLine four\na\nb"]


def test_page_without_semantic_elements():
    pages = [f"<body><div>Welcome to the shop</div><div id=c><div>Story {i} {'word ' * i}</div>tail</div><div>All rights reserved</div>" for i in range(8)]
    texts = main_texts(pages)
    assert all(t.startswith(f"Story {i}") and "rights" not in t and "Welcome" not in t for i, t in enumerate(texts))


def test_copies_of_an_article_keep_their_text():
    copies = [f"<body><nav>{i}</nav><article><h1>One</h1><p>Same text</p></article>" for i in range(6)]
    assert main_texts(copies) == ["One\nSame text"] * 6


def test_all_parts_of_an_article_are_kept():
    pages = [f"<body><article><h1>Title {i}</h1><p>Lead {i}</p><div class='body'>{f'long{i} ' * 40}</div></article>" for i in range(6)]
    pages += [f"<body><div class='one'>First {i}</div><div class='two'>{f'second{i} ' * 40}</div>" for i in range(6)]
    texts = main_texts(pages[:6]) + main_texts(pages[6:])
    assert all(t.startswith(f"Title {i}\nLead {i}\nlong{i}") for i, t in enumerate(texts[:6]))
    assert all(t.startswith(f"First {i}\nsecond{i}") for i, t in enumerate(texts[6:]))


def test_headings_that_all_articles_share_are_kept():
    recipe = "<body><div>Cook book</div><article><header><h1>Dish {0}</h1></header><h2>Ingredients</h2><p>Flour {0}<h2>Method</h2><p>Stir {0}</article>"
    for n in (3, 8):
        assert main_texts([recipe.format(i) for i in range(n)]) == [f"Dish {i}\nIngredients\nFlour {i}\nMethod\nStir {i}" for i in range(n)]


def test_names_inside_a_sentence_drop_nothing():
    page = "<article><p>At <a class='share-price'>12 pounds</a> it was cheap.<div class='share'>Send</div></article>"
    assert main_texts([page]) == ["At 12 pounds it was cheap."]


def test_deeply_nested_and_long_pages():
    deep = [f"<body><div>Shop</div>{'<div>' * 3000}Story {i}{'</div>' * 3000}" for i in range(5)]
    assert main_texts(deep) == [f"Story {i}" for i in range(5)]
    long = ["<body><div>Shop</div>" + "".join(f"<p>{i} {j}" for j in range(3000 + i)) for i in range(5)]
    assert main_texts(long) == ["\n".join(f"{i} {j}" for j in range(3000 + i)) for i in range(5)]


def test_every_page_of_a_host_loses_the_template(spark):
    rows = [(h * 1000 + i, f"http://h{h}.example/{i}", f"<body><div>Welcome to the shop</div><div>Story {h} {i}</div>")
            for h, n in enumerate((4, 25, 26, 27, 49, 75, 300)) for i in range(n)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert got == {i: f"Story {i // 1000} {i % 1000}" for i, _, _ in rows}


def test_odd_rows(spark):
    rows = [(1, "http://a.example/x", page(1, "<p>x")[:-30]), (1, "http://a.example/x", page(1, "<p>x")[:-30]), (2, None, None), (3, "no url", ""),
            (None, "http://b.example", "plain &lt;text&gt; <b"), (4, "http://a.example/y", "<p>a b<div>c</p>d</div>"), (5, "http://a.example/z", "<" * 50)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit(1)).repartition(3)
    got = {(r.page_id, r.url): (r.text, r.n_chars) for r in extract_main_text(pages).collect()}
    assert extract_main_text(pages).count() == len(rows)
    assert got[1, "http://a.example/x"] == ("Title 1\nx", 9) and got[2, None] == ("", 0) and got[3, "no url"] == ("", 0)
    assert got[None, "http://b.example"][0] == "plain <text>" and got[4, "http://a.example/y"][0] == "a b\nc\nd"
    assert extract_main_text(pages.limit(0)).count() == 0
