"""Articles of made-up sites with different templates, none of which the operator was told of."""

from __future__ import annotations

import random

from quarry.llm import page_text
from tests.llm.texts import prose


def line(rng, n):
    return " ".join(prose(rng, n).split())


def semantic(rng, title, paragraphs):
    notice = "<div class='cookie-notice'><p>We bake cookies.</p></div>" if rng.random() < 0.4 else ""
    aside = f"<aside><p>{line(rng, 30)}</p></aside>" if rng.random() < 0.5 else ""
    body = "".join(f"<p>{p}" for p in paragraphs)  # paragraphs left open
    return (f"<html><head><title>{title}</title><script>if (a<b) t='</p>'</script></head><body><header>Site</header>{notice}"
            f"<nav><a href=/>Home</a></nav><main><h1>{title}</h1>{body}</main>{aside}"
            f"<section id=comments><p>{line(rng, 80)}</p></section><footer>&copy; us</footer>")


def plain(rng, title, paragraphs):
    """Only divs, none with a telling name."""
    links = "".join(f"<li><a href='/{i}'>{line(rng, 3)}</a></li>" for i in range(rng.randint(3, 9)))
    extra = "<div class=x><div>Read our terms before you go on.</div></div>"
    body = "".join(f"<p>{p}</p>\n" for p in paragraphs)
    return (f"<body><div class=a><ul>{links}</ul></div><div class=b><div class=c><h2>{title}</h2>{body}</div></div>"
            f"<div class=d><ul>{links}</ul></div>{extra}</body>")


def shop_form(rng, title, paragraphs):
    """The whole page inside a form, with lists and a table in the text."""
    items = "".join(f"<li>{p}</li>" for p in paragraphs)
    return f"<body><form action=/><div class=menu><a>menu</a></div><article><h1>{title}</h1><ul>{items}</ul></article><select><option>1</select></form></body>"


def test_articles_of_several_templates(spark):
    rng = random.Random(11)
    rows, expected = [], {}
    for site, build in enumerate((semantic, plain, shop_form)):
        for _ in range(25):
            title = line(rng, 4)
            texts = [line(rng, rng.choice([5, 40, 90])) for _ in range(rng.randint(2, 8))]
            marked = [f"<b>{t[:4]}</b>{t[4:]}".replace(" ", "\n  ", 1) + " &amp; &lt;b&gt;" for t in texts]
            rows.append((len(rows), f"http://site{site}.example/{len(rows)}", build(rng, title, marked), "x"))
            expected[rows[-1][0]] = "\n\n".join([title, *(" ".join(f"{t} & <b>".split()) for t in texts)])
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, host string").repartition(4)
    found = {r.page_id: r.text for r in page_text.page_texts(pages).collect()}
    assert {i for i in expected if found[i] != expected[i]} == set()


def test_copies_keep_their_heading(spark):
    page = "<body><article><h1>One title</h1><p>first {}</p><p>second</p></article></body>"
    rows = [(i, "http://a.example/", page.format(i % 2)) for i in range(40)]
    found = page_text.page_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.text for r in found} == {f"One title\n\nfirst {i}\n\nsecond" for i in (0, 1)}


def test_odd_pages(spark):
    texts = {1: None, 2: "", 3: "no markup at all", 4: "<div>" * 20_000 + "deep", 5: "<a x=\"" * 20_000, 6: "<!-- open",
             7: "<p>one<p>two", 8: "<h2>a</h2><p>b</p>" * 5_000, 9: "</p></div>end", 10: "<nav>menu</nav>"}
    rows = [(i, None if i % 2 else "//x.example/a", text) for i, text in texts.items()] * 2
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    found = page_text.page_texts(pages)
    assert found.count() == len(rows)
    by_id = {r.page_id: r for r in found.collect()}
    assert by_id[1].text == by_id[2].text == by_id[6].text == by_id[10].text == "" and by_id[3].text == "no markup at all"
    assert by_id[7].text == "one\n\ntwo" and by_id[8].text == "\n\n".join(["a", "b"] * 5_000) and by_id[9].text == "end"
    assert all(r.n_chars == len(r.text) for r in by_id.values())
    assert page_text.page_texts(pages.limit(0)).collect() == []
