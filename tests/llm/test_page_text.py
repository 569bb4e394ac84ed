"""Main texts of pages made up from two site templates."""

import random

from trapline.llm import page_text as p

SCHEMA = "page_id long, url string, html string, host string, template string, text string"


def blog(words, i):
    paragraphs = [words(30) for _ in range(3)]
    body = "".join(f"<p class=x>{t[:40]}<b>{t[40:]}</b> &amp; so\n  on" for t in paragraphs)
    html = f"""<!DOCTYPE html><html><head><title>T {i}</title><style>p {{}}</style></head><body>
      <header><h1>My blog</h1></header><nav><ul><li><a href=/>Home</a><li><a href=/a>{words(2)}</a></ul></nav>
      <div id="content"><h1>Title {i}</h1>{body}<div class="ad">Buy {words(4)}</div><script>if (a < b) x("<p>no</p>")</script></div>
      <aside>{words(12)}</aside><div class="comments"><p>{words(25)}</p></div><footer>Imprint</footer></body></html>"""
    return html, "\n".join([f"Title {i}", *(f"{t} & so on" for t in paragraphs)])


def shop(words, i):
    text = words(80)
    html = f"<body><div class='cookie-notice'>We use cookies</div><table><tr><td><ul><li><a href=x>{words(3)}</a></li></ul></td></tr></table><article><h2>{i}&#33;</h2><p>{text}</p></article><form><p>Send {words(3)}</p></form></body>"
    return html, f"{i}!\n{text}"


def test_articles_without_what_surrounds_them(spark):
    rng = random.Random(9)
    words = lambda n: " ".join(rng.choice(["river", "stone", "cloud", "Äpfel", "light"]) + str(rng.randrange(99)) for _ in range(n))
    rows, want = [], {}
    for i in range(60):
        html, want[i] = (blog if i % 2 else shop)(words, i)
        rows.append((i, f"https://{'blog' if i % 2 else 'SHOP'}.example:80/{i}", html, "h", "t", "x"))
    odd = [None, "", "<", "<p", "</div></div>", "<div>" * 5000, "<!-- never closed <p>text</p>"]
    rows += [(100 + i, None if i % 2 else "no address", h, "h", "t", "x") for i, h in enumerate(odd)]
    got = p.main_texts(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(got) == len(rows)
    assert {r.page_id: r.text for r in got if r.page_id < 100} == want
    assert all(r.n_chars == len(r.text) for r in got)
    assert [r.text for r in got if r.page_id in (100, 101)] == ["", ""]


def test_hosts_with_several_layouts(spark):
    rng = random.Random(4)
    words = lambda n: " ".join(f"word{rng.randrange(999)}" for _ in range(n))
    rows, want = [], {}
    for i in range(80):
        want[i] = words(20_000 if i == 7 else 40)
        tag = "div" if i % 8 == 7 else "article"
        html = f"<body><nav><a href=/>{words(2)}</a></nav><{tag}><p>{want[i]}</p></{tag}><footer>Imprint</footer></body>"
        rows.append((i, "https://news.example/" if i < 40 else None, html, "h", "t", "x"))
    got = p.main_texts(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r.page_id: r.text for r in got} == want


def test_nothing_of_an_article_is_lost():
    words = lambda seed, n: " ".join(f"word{random.Random(seed + k).randrange(999)}" for k in range(n))
    around = "<nav><a href=/>Home</a></nav>{}<footer>Imprint</footer>"
    pages = {
        "equal pages": [("<article><h1>Same</h1><p>Same text here</p></article>", "Same\nSame text here")] * 4,
        "subheadings": [
            (f"<article><h1>{words(i, 2)}</h1><h2>Ingredients</h2><ul><li>{words(9 * i, 5)}</ul></article>", f"{words(i, 2)}\nIngredients\n{words(9 * i, 5)}")
            for i in range(1, 6)
        ],
        "names": [
            (f"<div class='post has-sidebar'><article><header class='entry-header'><h1>{words(i, 3)}</h1></header><p title=it's>{words(7 * i, 9)}</p></article></div>"
             f"<div class='site-footer'>{words(i, 4)}</div><div id=comments-area>{words(5 * i, 90)}</div>", f"{words(i, 3)}\n{words(7 * i, 9)}")
            for i in range(1, 6)
        ],
        "parts": [
            (f"<div><section><p>{words(i, 9)}</p></section><section class=widget><p>{words(7 * i, 40)}</p></section></div>", f"{words(i, 9)}\n{words(7 * i, 40)}")
            for i in range(1, 6)
        ],
    }
    for name, host in pages.items():
        html = [f"<body class='post has-sidebar'>{around.format(body)}</body>" for body, _ in host]
        trees = [p.parse(h)[0] for h in html]
        for tree in trees[1:]:
            p.merge(trees[0], tree)
        template = p.json.dumps(trees[0].row())
        assert [p.extract(h, template) for h in html] == [text for _, text in host], name
        assert [p.extract(h, None) for h in html] == [text for _, text in host], name


def test_repeated_rows(spark):
    html = "<body><article><p>one text</p></article></body>"
    rows = [(1, "https://a.example/", html, "h", "t", "x")] * 5
    assert [r.text for r in p.main_texts(spark.createDataFrame(rows, SCHEMA)).collect()] == ["one text"] * 5


def test_no_pages(spark):
    assert p.main_texts(spark.createDataFrame([], SCHEMA)).collect() == []
