"""Main texts of pages that are made up for the test."""

import pytest
from pyspark.sql import functions as F

from obsframe.llm.main_text import _Page, align, extract_main_text, main_part, page_texts, pattern_from, slots_of, text_of


def text(html):
    return text_of(main_part(_Page(html).root))


@pytest.mark.parametrize("html, want", [
    ("", ""),
    ("plain &amp; simple", "plain & simple"),
    ("<p>One<p>two<br>lines \n here</p> after", "One\ntwo lines here\nafter"),
    ("<title>T</title><nav>Menu</nav><article><h1>A &amp</h1><p><b>x<br><p>y</p></article><footer>&copy;</footer>", "A &\nx\ny"),
    ("<article><header><h1>Title</h1></header><p>Text<aside>no</aside><div class='post-comments'>Nice!</div></article>", "Title\nText"),
    ("<div class='page with-sidebar'><div id=sideBar-1>no</div><p>a<script>var t='</p>'</script>b</div>", "ab"),
    ("<header>Site</header><main><p>a&nbsp;b</p><ul><li>1<li>2</ul><table><tr><td>x<td>y<tr><td>z</table></main>", "a b\n1\n2\nx y\nz"),
    ("<article>short</article><article>the longer one</article>", "the longer one"),
    ("<div>" * 5000 + "deep", "deep"),
    ("<p>unclosed <!-- comment --> <a href='x'>link</a> &lt;b&gt;", "unclosed link <b>"),
])
def test_text_of_one_page(html, want):
    assert text(html) == want


def test_alignment_is_the_largest_ordered_matching():
    """Against a plain recursion over all ordered pairs of children."""
    import json
    import random

    rng = random.Random(3)

    def page(depth=0):
        return "".join(f"<div class={rng.choice('abc')}>{page(depth + 1) if depth < 3 else ''}</div>" for _ in range(rng.randrange(4)))

    def size(a, b):
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i in range(1, len(a)):
            for j in range(1, len(b)):
                pair = table[i - 1][j - 1] + (size(a[i], b[j]) if a[i][0] == b[j][0] else 0)
                table[i][j] = max(table[i - 1][j], table[i][j - 1], pair)
        return 1 + max(map(max, table))

    for _ in range(200):
        a, b = (slots_of(_Page(page()).root) for _ in range(2))
        assert align(pattern_from(json.dumps(a.pattern())), b)[0] == size(a.pattern(), b.pattern())


def test_what_a_site_repeats_is_template(spark):
    page = "<div class=top>Welcome to our site</div><div class=body><h3>Story {0}</h3><p>It was {0}.</p><p>The end.</p></div><div>Visit us again</div>"
    rows = [(i, f"http://A.example/{i}", page.format(i), "mine") for i in range(8)]
    rows += [(10, "http://b.example/", page.format(0), None), (11, None, None, None), (12, "http://a.example/x", "<article>Alone</article>", None)]
    rows += [(20 + i, "http://c.example/", f"<article><h1>Same</h1><p>{i}</p><div>Tell your friends</div></article>", None) for i in range(6)]
    pages = spark.createDataFrame(rows, "id long, url string, html string, host string").withColumn("text", F.lit("old"))
    got = {r.id: r for r in extract_main_text(pages).collect()}
    assert len(got) == len(rows) and got[3].host == "mine"
    assert [got[i].text for i in range(8)] == [f"Story {i}\nIt was {i}.\nThe end." for i in range(8)]
    # One page of its own shows no template; a page unlike the others keeps what it has.
    assert got[10].text == "Welcome to our site\nStory 0\nIt was 0.\nThe end.\nVisit us again"
    assert (got[11].text, got[12].text) == ("", "Alone")
    # An article's title stays even where all pages have the same.
    assert [got[20 + i].text for i in range(6)] == [f"Same\n{i}" for i in range(6)]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_whole_table_against_the_article_elements(spark, sf_mid):
    import html
    import re

    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf_mid}/pages.parquet").collect()}
    for row in page_texts(spark, sf_mid).collect():
        article = re.search("<article>(.*)</article>", pages[row.page_id], re.DOTALL)[1]
        blocks = (" ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split("</?(?:p|h1)>", article))
        assert row.text == "\n".join(b for b in blocks if b)
        assert row.n_chars == len(row.text)
