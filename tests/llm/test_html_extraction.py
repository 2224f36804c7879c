"""Tests for main-text extraction on synthetic pages built from known articles."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from caseloom.llm.html_extraction import extract_main_text, build_site_style_tree
from caseloom.llm.page_outline import parse_outline
from caseloom.llm.pruning import PageNode, PruningPolicy
from tests.llm.corpus import (
    collect_multiset,
    make_df,
    generate_prose,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def flatten_preorder(node, path=(), parent=-1, flattened=None) -> list[tuple]:
    """Return (node, style tree path, parent index) for each node, in preorder."""
    flattened = [] if flattened is None else flattened
    index = len(flattened)
    signatures = tuple(child.look for child in node.children)
    flattened.append((node, path, parent))
    for i, child in enumerate(node.children):
        step = child.look if signatures.count(child.look) == 1 else (signatures, i)
        flatten_preorder(child, (*path, step), index, flattened)
    return flattened


def reference_style_tree(htmls: list[str]) -> dict[tuple, tuple[str, float, int]]:
    """Build one site's style tree, mapping each path to (signature, importance, style count)."""
    nodes_by_path, tree = defaultdict(list), {}
    for html in htmls:
        for node, path, _ in flatten_preorder(parse_outline(html)):
            nodes_by_path[path].append(node)
    for path, nodes in nodes_by_path.items():
        styles, m = Counter(
            tuple(c.look for c in node.children) for node in nodes
        ), len(nodes)
        texts = ["\n\n".join(node.blocks) for node in nodes if node.blocks]
        phrases = Counter(
            part for text in texts for part in set(re.split(r"\. |\n\n", text))
        )
        if m == 1:
            importance = 1.0
        elif phrases:
            importance = (
                1 - sum(n * math.log(n, m) for n in phrases.values()) / phrases.total()
            )
        else:
            importance = -sum(n / m * math.log(n / m, m) for n in styles.values())
        tree[path] = nodes[0].look, round(importance, 9), len(styles)
    return tree


def reference_blocks(html: str, tree: dict) -> list[str]:
    flattened = flatten_preorder(parse_outline(html))
    nodes = [
        PageNode(
            parent,
            node.look,
            node.marks,
            *tree[path][1:],
            len("\n\n".join(node.blocks)),
        )
        for node, path, parent in flattened
    ]
    return [
        block
        for i in PruningPolicy().kept_places(nodes)
        for block in flattened[i][0].blocks
    ]


def article(seed: object, n_paragraphs: int = 3) -> tuple[str, str]:
    paragraphs = [generate_prose((seed, i), 40) for i in range(n_paragraphs)]
    return "".join(f"<p>{text}</p>" for text in paragraphs), "\n\n".join(paragraphs)


def run_extraction(spark, pages, **policy_kwargs) -> Counter:
    pages_df = with_conflicting_columns(make_df(spark, pages, PAGES_SCHEMA))
    return collect_multiset(
        extract_main_text(pages_df, PruningPolicy(**policy_kwargs)).select(
            "page_id", "text"
        )
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a \n\t b<b>c</b><br>d<p>e", ["a bc d", "e"]),
        ("&amp;lt; &eacute;&#x41;&nbsp;1 < 2", ["&lt; éA 1 < 2"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->a',
            ["a"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>",
            list("abcdef"),
        ),
        (
            "<header>x</header><article><header><h1>a</h1></header>b<footer>x</footer>",
            ["a", "b"],
        ),
        (
            "<nav>x</nav><aside>x</aside><form>x<button>x</button></form>a<div id=comments>x",
            ["a"],
        ),
        (
            "<div class=cookie-notice>x</div><div role=navigation>x</div><p id=adBox>x<p>a",
            ["a"],
        ),
        (
            '<div class="page has-sidebar">a <span class=ad>b</span><p hidden>x</p>c',
            ["a b", "c"],
        ),
        (
            "<article>a</article><div id=comments><article class=comment>longer</article>",
            ["a"],
        ),
        ("<nav>x</nav><div class=ad>x</div><article></article><footer>x</footer>", []),
        (
            '<form><article>a</article>x</form><div class="nav-wrap"><main>b</main>x',
            ["a", "b"],
        ),
        (
            '<pre>a <span class="comment">b</span></pre><h2 id="related-work">c</h2>',
            ["a b", "c"],
        ),
        ("</div></p>a<![bogus]><div/>b<svg><title>x</title></svg>", ["a", "b"]),
    ],
)
def test_parses_text_blocks_like_a_browser(html, blocks):
    assert reference_blocks(html, reference_style_tree([html])) == blocks


def test_style_tree_removes_boilerplate_without_markup_hints(spark):
    pages, expected = [], Counter()
    for n in range(420):
        host = "large" if n >= 20 else f"small{n // 2}"
        body, text = article(n, 1 + n % 4)
        offer = f'<div class="k9">{generate_prose("offer", 9)}</div>' * (
            n >= 20 and n % 3 == 0
        )
        header, footer = (
            f"<div><p>{generate_prose((host, part), 60)}</p></div>" for part in "tb"
        )
        pages.append(
            (n, f"https://{host}.test/{n}", f"{header}{offer}<div>{body}</div>{footer}")
        )
        expected[n, text] += 1
    other_host_html = f"<div><p>{generate_prose(('large', 't'), 60)}</p></div>"
    pages.append((500, "https://other.test/", other_host_html))
    expected[500, generate_prose(("large", "t"), 60)] += 1
    assert run_extraction(spark, pages, trust_markup=False) == expected


def test_keeps_repeated_article_blocks_when_layout_varies(spark):
    pages, expected = [], Counter()
    for n in range(6):
        parts = [article((n, i), 1) for i in range(2 + n)]
        body = "".join(f"<section>{html}</section>" for html, _ in parts)
        for host, page_id, content in ("varied", n, body), (
            "fixed",
            10 + n,
            f"<div>{body}</div>",
        ):
            html = f'<div class="top">Welcome</div><div>{content}<div class="end">Sources</div></div>'
            pages.append((page_id, f"https://{host}.test/{n}", html))
        expected[n, "\n\n".join([*(text for _, text in parts), "Sources"])] += 1
        expected[10 + n, "\n\n".join(text for _, text in parts)] += 1
    assert run_extraction(spark, pages) == expected


def test_duplicate_pages_do_not_affect_other_articles_on_same_host(spark):
    pages, expected = [], Counter()
    for n in range(210):
        body, text = article(min(n, 10))
        if n < 3:
            item = generate_prose(("item", n), 6)
            body = f"{body}<ul><li>{item}</li></ul>"
            text = f"{text}\n\n{item}"
        html_comment = f"<!-- request {n} -->" * (n % 2)
        html = f'<div class="top">Welcome</div><article>{body}</article>{html_comment}'
        pages.append((n, f"https://copies.test/{n}", html))
        expected[n, text] += 1
    assert run_extraction(spark, pages) == expected


def test_style_tree_and_extracted_text_match_reference(spark):
    rng, sites = random.Random(3), defaultdict(list)
    wrappers = [
        "<div>{}</div>",
        '<div class="k">{}</div>',
        "<ul><li>{}</ul>",
        "<aside>{}</aside>",
    ]
    for n in range(150):
        parts = [
            rng.choice(wrappers).format(generate_prose(rng.randrange(4), 25))
            for _ in range(n % 4)
        ]
        parts.insert(
            rng.randrange(2), rng.choice(wrappers[:3]).format(article(n, 1 + n % 3)[0])
        )
        page = rng.choice(wrappers[:2]).format("".join(parts))
        sites[f"h{rng.randrange(1 + n % 9)}"].append(page)
    trees = {host: reference_style_tree(htmls) for host, htmls in sites.items()}
    pages = [
        (hash(html), f"a://{host}", html) for host in sites for html in sites[host]
    ]

    tree_df = build_site_style_tree(make_df(spark, pages, PAGES_SCHEMA))
    assert collect_multiset(
        tree_df.select("host", "look", "importance", "n_styles")
    ) == Counter(
        (host, *node) for host, tree in trees.items() for node in tree.values()
    )
    assert run_extraction(spark, pages) == Counter(
        (page_id, "\n\n".join(reference_blocks(html, trees[url[4:]])))
        for page_id, url, html in pages
    )


def test_keeps_articles_with_repeated_content_or_boilerplate_like_classes(spark):
    cases = []
    for n in range(40):
        (shared, shared_text), (unique, unique_text), item = (
            article("same"),
            article(n),
            generate_prose(-n, 6),
        )
        advert = f'<div class="ad">{generate_prose(n, 12)}</div>'
        heading = '<h2 class="t">Ingredients</h2>'
        list_html = f"{unique}<ul><li>{item}</ul>"
        list_text = f"{unique_text}\n\n{item}"
        rotated = (list_html, list_text) if n < 3 else (shared, shared_text)
        price = '<p>closed at <span class="share-price">42 dollars</span> today</p>'
        sites = {
            "stamped": (
                f"<article>{shared}</article><div>Served 10:{n:02}</div>",
                shared_text,
            ),
            "rotating": (f"{advert}<div>{rotated[0]}</div>", rotated[1]),
            "recipes": (
                f"<p>Welcome<div>{heading}{list_html}",
                f"Ingredients\n\n{list_text}",
            ),
            "wrapped": (
                f'<div class="content-sidebar-wrap">{advert}<article>{unique}',
                unique_text,
            ),
            "open": (
                f'<article class="post comments-open">{unique}</article>{advert}',
                unique_text,
            ),
            "inline": (
                f"<article>{unique}{price}",
                f"{unique_text}\n\nclosed at 42 dollars today",
            ),
        }
        cases += [(f"https://{host}.test/{n}", *page) for host, page in sites.items()]
    pages = [(n, url, html) for n, (url, html, _) in enumerate(cases)]
    assert run_extraction(spark, pages) == Counter(
        (n, case[2]) for n, case in enumerate(cases)
    )


def test_importance_overrides_misleading_markup(spark):
    teaser = f"<article>{article('teaser')[0]}</article>"
    pages = [
        (n, "a://h", f'{teaser}<div class="promo">{article(n, 12)[0]}')
        for n in range(9)
    ]
    assert run_extraction(spark, pages) == Counter(
        (n, article(n, 12)[1]) for n in range(9)
    )
    assert run_extraction(spark, pages[:1]) == {(0, article("teaser")[1]): 1}


def test_importance_equals_style_or_phrase_entropy(spark):
    suffixes = ["", "", "<ul></ul>", "<ol></ol>"]
    pages = [
        (n, "a://h", f"<div>Same. Own {n}</div>{suffix}")
        for n, suffix in enumerate(suffixes)
    ]
    tree_df = build_site_style_tree(make_df(spark, pages, PAGES_SCHEMA))
    style_entropy = -sum(p * math.log(p, 4) for p in (0.5, 0.25, 0.25))
    assert dict(tree_df.select("look", "importance").collect()) == pytest.approx(
        {"body": style_entropy, "div": 0, "#text": 0.5, "ul": 1, "ol": 1}
    )


def test_handles_edge_case_pages(spark):
    (short_html, short_text), (long_html, long_text) = article("short"), article(
        "long", 2000
    )
    comments_template = '<div class="comments"><p>{}</p></div>'
    cases = [
        (1, "https://a.test/1", None, ""),
        (2, "https://a.test/2", "", ""),
        (
            3,
            "https://a.test/3",
            f"<nav>x</nav>{long_html}{comments_template.format(generate_prose(3, 30))}",
            long_text,
        ),
        (4, "https://a.test/4", "<nav>only a menu</nav>", ""),
        (5, "https://copies.test/", short_html, short_text),
        (5, "https://copies.test/", short_html, short_text),
        (6, None, f"<div>same</div>{short_html}", f"same\n\n{short_text}"),
        (None, "no host", "<div>same</div>more", "same\n\nmore"),
        (7, "https://deep.test/", "<div>" * 3000 + "deep", "deep"),
    ]
    actual = run_extraction(spark, [case[:3] for case in cases])
    assert actual == Counter((case[0], case[3]) for case in cases)


def test_empty_input_returns_no_rows(spark):
    assert not run_extraction(spark, [])
