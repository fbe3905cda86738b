import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.llm.boosted_trees import BoostedTrees
from eventlens.llm.dom import NodeKind, Nodes
from eventlens.llm.html_extraction import ArticleExtractor, select_content_nodes
from eventlens.llm.queries import page_main_texts
from tests.llm.corpus import make_documents_df, generate_prose, sample_rows
from tests.support.tables import assert_rows

FIRST, SECOND = (" ".join(generate_prose(seed, 60).split()) for seed in (1, 2))
HTML_FRAGMENTS = [*"<>/&#;![-x '", "<p>", "</p>", "<li>", "<div", "<svg>", "</svg>"]
HTML_FRAGMENTS += ["<b class=ad>", "<b>", "</b>"]

# A synthetic page containing every kind of boilerplate.
BOILERPLATE_PAGE = f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style></head>
<body class="has-sidebar"><div id="cookieNotice"><p>{generate_prose(3, 30)}</p><button>OK</button></div>
<header><h1>Site name</h1><nav><a href=/>Home</a> <a href=/b>About</a></nav></header>
<div class="layout with-sidebar"><main><article class="post tag-social">
  <h1>Fish &amp; chips &#8364;5</h1>
  <p>{FIRST}<script>document.write("</p>no")</script>
  <div class="ad-slot">{generate_prose(4, 40)}</div>
  <p>Un<b>bro</b>ken,<br>broken <!-- no --><span hidden>no</span><a href=x>linked</a>.
  <ul><li>one<li>two</ul><table><tr><td>three<td>four</table><p>{SECOND}</p>
  <section id="comments"><article><p>{generate_prose(5, 400)}</p></article></section>
  <form><label>Your reply</label><textarea>text</textarea></form>
</article></main><aside><article><h2>Teaser</h2><p>{generate_prose(6, 90)}</p></article></aside></div>
<footer>&copy; Site</footer>"""


@pytest.fixture(scope="module", params=[0, 1, 2])
def extractor(spark, corpus, request):
    return ArticleExtractor.fit(
        spark.read.parquet(f"{corpus}/pages.parquet"), seed=request.param
    )


def article_of(page):
    match = re.search("<article>(.*)</article>", page or "", re.DOTALL)
    return (
        " ".join(html.unescape(re.sub("<[^>]*>", " ", match[1])).split())
        if match
        else ""
    )


def test_extracts_article_from_every_sample_page(spark, corpus):
    pages = spark.read.parquet(f"{corpus}/pages.parquet").collect()
    expected = [
        (p.page_id, p.url, article_of(p.html), len(article_of(p.html))) for p in pages
    ]
    assert_rows(page_main_texts(spark, corpus), expected)


def test_extracts_unseen_pages_with_and_without_semantic_markup(extractor, samples):
    pages = [page for (page,) in sample_rows(samples, "pages", "html", scale="sf0.1")]
    div_pages = [
        re.sub(r"<(/?)(article|nav|footer|div)[^>]*>", r"<\1div>", page)
        for page in pages
    ]
    expected = list(map(article_of, pages))
    assert extractor.main_texts(pages) == expected
    assert np.mean(np.equal(extractor.main_texts(div_pages), expected)) > 0.97


@pytest.mark.parametrize("tags", ["none", "article", "article|main"])
def test_removes_boilerplate_and_preserves_content(extractor, tags):
    page = re.sub(rf"<(/?)({tags})\b[^>]*>", r"<\1div>", BOILERPLATE_PAGE)
    article = (
        f"Fish & chips €5 {FIRST} Unbroken, broken linked. one two three four {SECOND}"
    )
    assert extractor.main_texts([page]) == [article]


@pytest.mark.parametrize(
    "layout",
    [
        "{menu}<article><header><h1>Title</h1></header>{body}</article>{footer}",
        "{menu}<main><div class=entry-header><h1>Title</h1></div><div>{body}</div></main>{footer}",
        "<div id=main><header><h1>Site</h1>{menu}</header><h2>Title</h2>{body}</div>{footer}",
        "<header><div class=content><h1>Site</h1><p>Motto</div></header>"
        "<div class=content><h2>Title</h2>{body}</div>{footer}",
        "{menu}<article><h1>Title</h1>{body}<aside><h1>More</h1><p>Teaser</aside></article>",
        "{menu}<div class=post><h1>Title</h1>{body}</div>"
        "<div><article><h3><a href=/x>Another story</a></h3><p>A teaser.</article></div>",
        "<form>{menu}<div><h1>Title</h1>{body}</div>{footer}</form>",
        "<form>{menu}<article><h2>Title</h2>{body}</article>{footer}</form>",
        "<div class=sidebar-right>{menu}<article><h2>Title</h2>{body}</article></div>{footer}",
        "<article><h1>Title</h1><span class=ad><span>Buy</span> now</span>{body}</article>",
        "<article><h1>Title</h1>{body}<cookie-banner>We use cookies.</cookie-banner></article>",
        "<article><h1>Title</h1>{body}<video>No player.</video><label>Mail</label></article>",
        "<article><h1>Title</h1>{body}<ol class=commentlist><li><p>Well said.</ol></article>",
    ],
)
def test_separates_article_from_surrounding_and_embedded_boilerplate(extractor, layout):
    page = layout.format(
        menu="<nav><a href=/>Home</a> <a href=/b>About</a></nav>",
        body=f"<p>{FIRST}</p><p>{SECOND}</p>",
        footer="<footer>&copy; Site</footer>",
    )
    assert extractor.main_texts([page]) == [f"Title {FIRST} {SECOND}"]


@pytest.mark.parametrize(
    "body",
    [
        "<p>{}</p><section><h2>{head}</h2><p>{}</p></section><p>{}</p>",
        "<p>{}</p>" + "<section><h2>{head}</h2><p>{}</p></section>" * 2,
        "<div><p>{}</p></div>" * 3,
        "<details><summary>{head}</summary><div><p>{}</p></div></details>" * 3,
        "<p>{}</p><h2 id=social-impact>{head}</h2><p>{}</p><h2 id=discussion>{head}</h2><p>{}</p>",
        "<p>{}</p><section id=related-work><h2 class=section-header>{head}</h2><p>{}</section>",
        "<p>{}</p><table><tr class=header><th>{head}<th>b<tr><td>1<td>2</table><p>{}</p>",
    ],
)
def test_preserves_article_sections_containers_and_headings(extractor, samples, body):
    pages = []
    for n, (page,) in enumerate(sample_rows(samples, "pages", "html")[:20]):
        texts = [generate_prose(3 * n + k, 15 + 40 * ((n + k) % 5)) for k in range(3)]
        article = f"<article><h1>Title</h1>{body.format(*texts, head=generate_prose(n, 3))}</article>"
        pages.append(re.sub("(?s)<article>.*</article>", article, page))
    assert extractor.main_texts(pages) == list(map(article_of, pages))


def test_ignores_boilerplate_class_names_in_inline_text(extractor):
    page = f"<article><p>{FIRST}<pre>x = 1 <span class=comment># one</span>!</pre></article>"
    assert extractor.main_texts([page]) == [f"{FIRST} x = 1 # one!"]


def test_handles_edge_case_pages(spark, extractor):
    cases = {
        None: "",
        "": "",
        "<nav><a>Home</a></nav><footer>Only furniture here.</footer>": "",
        FIRST: FIRST,
        f"<article class='comments-open'><h1>Title</h1><p>{FIRST}": f"Title {FIRST}",
        f"</div></p><![odd]><article>{FIRST}<a href='cut": FIRST,
        f"<article>{FIRST}&#{'7' * 5000};&#{'0' * 5000}65;": f"{FIRST}\ufffdA",
        f"<article>{'<div>' * 20_000}{FIRST}": FIRST,
        f"<article>{f'<p>{FIRST}' * 5000}": " ".join([FIRST] * 5000),
    }
    rows = [(1, "clashes", None, None, page) for page in cases] * 2
    pages_df = make_documents_df(spark, rows, "page_id bigint, url string, html string")
    assert_rows(
        extractor.extract(pages_df),
        [(None, None, t, len(t)) for t in cases.values()] * 2,
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_input_parses_into_single_tree(fragments):
    nodes = Nodes.parse(["".join(fragments)])
    assert (
        nodes.end[0] == len(nodes.kind) and (nodes.end <= nodes.end[nodes.parent]).all()
    )


@pytest.mark.parametrize("seed", range(20))
def test_decoding_finds_optimal_consistent_node_selection(seed):
    nodes = Nodes.parse(["<div><p>a</p>b<p></p></div><div>c<p>d</p></div>"])
    log_odds = np.random.default_rng(seed).normal(size=len(nodes.kind))

    def is_consistent(mask):
        has_child = np.isin(np.arange(len(mask)), nodes.parent[1:][mask[1:]])
        return (
            mask <= mask[nodes.parent] & (has_child | (nodes.kind == NodeKind.TEXT))
        ).all()

    masks = filter(
        is_consistent, map(np.array, product([False, True], repeat=len(log_odds)))
    )
    best_mask = max(masks, key=lambda mask: log_odds[mask].sum())
    assert select_content_nodes(nodes, log_odds) == best_mask.tolist()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    labels = (features[:, 0] > 0.3) != (features[:, 3] > -0.2)
    trees = BoostedTrees.fit(
        features[:3000], labels[:3000], n_trees=30, depth=3, seed=0
    )
    assert np.mean((trees.log_odds(features[3000:]) > 0) == labels[3000:]) > 0.96
