"""Page text, url verdicts and vector searches on small made-up tables."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from geomarts.llm import host_reputation, page_template, posting_search, segment_search

PAGE = (
    "<html><head><title>T</title><script>a<b</script></head><body><header>Site</header><nav><a href=x>Menu</a></nav>"
    "<div id='content'><h1>Head {0}</h1><p>One long line that fills most of the page with its own words <b>two</b>  three &amp; {0}<br>four<p>Five</div>"
    "<div class='cookie-notice'>Cookies</div><p>All rights reserved</p><footer>End</footer></body></html>"
)


def test_page_text_without_an_article_element(spark):
    pages = [(i, f"http://a.org/{i}", PAGE.format(i), "x") for i in range(12)] + [(90, None, None, "x"), (91, "odd", "", "x"), (92, "http://b.org", "plain < text", "x")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string, host string")
    found = {r.page_id: r.text for r in page_template.extract_articles(rows, "page_id", "url", "html").collect()}
    assert all(found[i] == f"Head {i}\n\nOne long line that fills most of the page with its own words two three & {i} four\n\nFive" for i in range(12))
    assert (found[90], found[91], found[92]) == ("", "", "plain < text")


def test_page_text_of_an_article_element():
    page = "<body><nav>x</nav><article><header><h1>H</h1></header><p>a&nbsp; b</p><aside>y</aside><div class=comments>z</div></article>tail"
    assert page_template.main_text(page, None, set()) == "H\n\na b"


@pytest.mark.parametrize(
    "page",
    [
        "<body class='right-sidebar'><article class='post comments-open'><p>Text of it</p></article></body>",
        "<body class=sidebar><main class=banner><p>Text of it</p></main><div class='ad'>Buy</div></body>",
        "<body><div class='share'><div id=x><p>Text of it</p></div></div><div class='wide ad'>Buy</div></body>",
    ],
)
def test_names_never_hide_the_whole_article(page):
    assert page_template.main_text(page, None, set()) == "Text of it"


def articles(spark, pages):
    found = page_template.extract_articles(spark.createDataFrame(pages, "page_id long, url string, html string"), "page_id", "url", "html").collect()
    assert len(found) == len(pages)
    return {r.page_id: r.text for r in found}


@pytest.mark.parametrize("copies", [1, 2])
def test_only_parts_of_nearly_all_articles_are_left_out(spark, copies):
    part = "<div class=box><h2>Our letter</h2><p>Get it each week</p></div>"
    quote = "<blockquote><p>To be or not to be</p></blockquote><table><tr><td>Rome<td>3</table>"
    page = "<body><article><h1>Head {0}</h1><p>Words of page {0} that no other page has</p>{1}<p>End of {0}</p></article></body>"
    pages = [(i, f"http://a.org/{i}", page.format(i, (part if i else "") + (quote if i % 5 == 0 else ""))) for i in range(30)]
    found = articles(spark, pages * copies)  # repeated pages change nothing
    for i in range(30):
        own = "To be or not to be\n\nRome\n\n3\n\n" if i % 5 == 0 else ""
        assert found[i] == f"Head {i}\n\nWords of page {i} that no other page has\n\n{own}End of {i}"


def test_an_article_that_pages_copy_stays_whole(spark):
    page = "<body><article><h1>Head copy</h1><div class=own><p>A longer piece of the article that is copied with it</p></div></article></body>"
    found = articles(spark, [(i, f"http://a.org/{i}", page) for i in range(9)])
    assert set(found.values()) == {"Head copy\n\nA longer piece of the article that is copied with it"}


def test_urls_by_rule_and_reputation(spark):
    urls = ["https://WWW.Example.org/es/1?q", "http://example.org/en/12#x", "http://a.org", "ftp://b.com/de/x", None, "no scheme"]
    urls += [f"http://bad.net/{i}" for i in range(60)] + [f"http://good{i}.net/" for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([(i, int(i >= 66)) for i in range(6, len(urls))] + [(0, None)], "page_id long, good int")
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/de/": "block"}
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in host_reputation.judge_urls(pages, "page_id", "url", outcomes, "good", rules).collect()}
    assert got[0] == ("www.example.org", "/es/1", "example.org/es/", "block") and got[1][2:] == ("example.org/en/1", "block")
    assert got[2] == ("a.org", "", None, "allow") and got[3][2] == "com/de/" and got[4][:2] == got[5][:2] == ("", "")
    assert got[10][3] == "block" and got[100][3] == "allow" and len(got) == len(urls)


def test_pages_decided_by_rules_give_their_host_a_reputation(spark):
    places = ["bad.com/de"] * 60 + ["good.com/fr"] * 60 + ["mixed.com/de", "mixed.com/fr"] * 30 + ["bad.com/en", "good.com/en", "mixed.com/en", "new.com/en", "other.net/de"]
    pages = spark.createDataFrame([(i, f"https://{p}/{i}") for i, p in enumerate(places)], "page_id long, url string")
    rules = {"com/de/": "block", "com/fr/": "allow"}
    got = {r.page_id: r for r in host_reputation.judge_urls(pages, "page_id", "url", None, "good", rules).collect()}
    assert [got[i].verdict for i in range(180, 185)] == ["block", "allow", "allow", "allow", "allow"]
    assert all(got[i].verdict == rules.get(got[i].rule) for i in range(180)) and len(got) == len(places)
    assert host_reputation.judge_urls(pages.where("false"), "page_id", "url", None, "good", rules).count() == 0


def test_vector_searches_against_brute_force(spark):
    rnd = np.random.default_rng(4)
    vectors = rnd.normal(size=(900, 16)).astype("f4")
    vectors[300:600] = vectors[0]  # a third are copies
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(901, None), (902, [None] * 16), (903, [float("nan")] * 16), (904, [1.0]), (905, [float("inf")] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, v array<float>")
    whole = np.floor(64 * vectors.astype("f8"))
    got = segment_search.largest_products(table, "vec_id", "v", F.col("vec_id") % 20 == 0, 64.0, 7).collect()
    for q in range(0, 900, 20):
        score = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(900), -score)) if i != q][:7]
        assert [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r.rank) if r.query_id == q] == [(i, int(score[i])) for i in order]
    settings = posting_search.Settings(per_list=40, block=64)
    near = posting_search.nearest(table, "vec_id", "v", F.col("vec_id") % 30 == 0, 10, settings).collect()
    hits = 0
    for q in range(0, 900, 30):
        distance = np.sqrt(((vectors.astype("f8") - vectors[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(900), distance)) if i != q][:10]
        hits += len(set(order) & {r.vec_id for r in near if r.query_id == q})
    assert hits >= 0.9 * 300
    empty = table.where("false")
    assert posting_search.nearest(empty, "vec_id", "v", F.lit(True), 10).count() == 0
    assert segment_search.largest_products(empty, "vec_id", "v", F.lit(True), 64.0, 7).count() == 0


def recall(spark, vectors, every, settings):
    """Share of the 10 true neighbours found for every so many vectors, and the least number of neighbours that one got."""
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "v": list(vectors.astype("f4"))}))
    near = posting_search.nearest(table, "vec_id", "v", F.col("vec_id") % every == 0, 10, settings).toArrow()
    asked, found, hits, least = near["query_id"].to_numpy(), near["vec_id"].to_numpy(), 0, 10
    for q in range(0, len(vectors), every):
        distance = ((vectors - vectors[q]) ** 2).sum(axis=1)
        distance[q] = np.inf
        own = found[asked == q]
        hits, least = hits + len(np.intersect1d(own, np.argpartition(distance, 10)[:10])), min(least, len(own))
    return hits / (10 * len(range(0, len(vectors), every))), least


def test_neighbours_are_found_however_many_lists_there_are(spark):
    vectors = np.random.default_rng(6).normal(size=(20_000, 32))
    assert recall(spark, vectors, 100, posting_search.Settings(per_list=20))[0] >= 0.93


def test_queries_on_a_small_list_get_all_their_neighbours(spark):
    rnd = np.random.default_rng(7)
    # Far apart groups of four: no list near a query holds ten others.
    vectors = np.repeat(rnd.normal(size=(100, 8)) * 100, 4, axis=0) + rnd.normal(size=(400, 8)) / 1000
    share, least = recall(spark, vectors, 10, posting_search.Settings(per_list=4, recall=0.1))
    assert least == 10


def test_centres_split_dense_and_sparse_regions_alike():
    rnd = np.random.default_rng(8)
    vectors = np.concatenate([rnd.normal(size=(6000, 16)) / 20, rnd.normal(size=(2000, 16)) * 3])
    graph = posting_search.CentreGraph(posting_search.fit_centres(vectors, 100))
    sizes = np.bincount(graph.all_distances(vectors).argmin(axis=1), minlength=100)
    assert sizes.max() <= 3 * sizes.mean()


def test_the_graph_finds_the_nearest_centres():
    rnd = np.random.default_rng(9)
    graph, vectors = posting_search.CentreGraph(rnd.normal(size=(3000, 16))), rnd.normal(size=(500, 16))
    near, distance = graph.search(vectors, 20)
    true = graph.all_distances(vectors)
    assert np.allclose(distance, np.take_along_axis(true, near, axis=1), atol=1e-3) and (np.diff(distance, axis=1) >= 0).all()
    assert (np.sort(near, axis=1)[:, 1:] != np.sort(near, axis=1)[:, :-1]).all()
    assert np.mean([len(np.intersect1d(a, b)) for a, b in zip(near, true.argsort(axis=1)[:, :20])]) >= 19


def test_repeated_rows_lose_no_neighbours(spark):
    rnd = np.random.default_rng(10)
    vectors = rnd.normal(size=(60, 8)).astype("f4")
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    once = spark.createDataFrame(rows, "vec_id long, v array<float>")
    # Ids repeat with equal and with greater vectors; one row has no id.
    table = once.union(once).union(spark.createDataFrame([(3, [9e9] * 8), (None, [1.0] * 8)], once.schema))
    every = F.col("vec_id") % 20 == 0
    for search in (
        lambda t: posting_search.nearest(t, "vec_id", "v", every, 6, posting_search.Settings(per_list=10)),
        lambda t: segment_search.largest_products(t, "vec_id", "v", every, 64.0, 6),
    ):
        found = sorted(map(tuple, search(table).collect()))
        assert found == sorted(map(tuple, search(once).collect())) and len(found) == 18
