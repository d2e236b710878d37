"""Extract the main text of web pages, using per-host voting to locate the article container.

Each page scores its containers and votes for the normalized tag-and-class path of the best one.
Spark aggregates the votes by host. A second pass extracts text at each host's top paths, which
corrects pages whose best container was a long teaser or an unlabeled comment thread.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    sort_array,
    struct,
)

from townmark.llm.arrays import as_objects, make_struct_array, text_slices
from townmark.llm.batches import batch_udf
from townmark.llm.html_tree import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Page,
    PageParser,
    Run,
)
from townmark.operators.joins import join_many_to_one
from townmark.sources.scratch import materialize

# Fraction of a container's score that propagates to its parent.
INHERITED_SHARE = 0.7

# Score multiplier for a container whose tag or attributes mark it as the article.
ARTICLE_BONUS = 2.0

# Link density above which a list or container is treated as a menu.
MENU_LINK_SHARE = 0.8

# Number of ancestor levels to search for a title outside the article container.
TITLE_LEVELS = 3

_MENU_TAGS = frozenset({"ul", "ol", "div", "td", "section"})
_ANONYMOUS_STEPS = frozenset({"div", "td"})


def _is_paragraph(element: Element) -> bool:
    """Return whether the element is a nested, text-only ``div`` with no class or id."""
    return (
        element.kind.step == "div"
        and not element.children
        and element.parent.parent is not None
    )


def score_containers(page: Page) -> dict[Element, float]:
    """Score candidate article containers by the length of their non-link text, decayed by depth."""
    text_scores = defaultdict(float)
    for text, link_chars, element in page.runs:
        text_scores[element] += max(len(text) - link_chars / MENU_LINK_SHARE, 0)
    for element in reversed(page.elements[1:]):
        if not element.kind.is_furniture:
            is_container = element.tag in CONTAINER_TAGS and not _is_paragraph(element)
            text_scores[element.parent] += text_scores[element] * (
                INHERITED_SHARE if is_container else 1
            )
    root = page.elements[0]
    scores = {root: text_scores[root]}
    weights = {root: 1.0}
    for element in page.elements[1:]:
        tag_info = element.kind
        local_weight = (
            0.5 if tag_info.is_wrapper else 0.0 if tag_info.is_furniture else 1.0
        )
        weights[element] = weight = local_weight * weights[element.parent]
        has_article_hint = element.tag in ("article", "main") or (
            tag_info.is_article and not tag_info.is_furniture
        )
        if element.tag in CONTAINER_TAGS and (weight == 1 or has_article_hint):
            scores[element] = (
                text_scores[element]
                * weight
                * (ARTICLE_BONUS if tag_info.is_article else 1)
            )
    return {element: score for element, score in scores.items() if score > 0}


def _ancestry(element: Element) -> list[Element]:
    """Return the elements from the page root down to and including ``element``."""
    ancestors = [element]
    while ancestors[-1].parent:
        ancestors.append(ancestors[-1].parent)
    return ancestors[::-1]


def _expand_to_title(
    page: Page, container: Element, scores: dict[Element, float]
) -> Element:
    """Expand a container with no ``h1`` to an ancestor, provided that adds only headings."""
    runs = page.runs[container.first_run : container.end_run]
    if any(run.element.tag == "h1" for run in runs):
        return container
    inner_elements = {run.element for run in runs}
    for ancestor in _ancestry(container)[-2:0:-1][:TITLE_LEVELS]:
        added_runs = [
            run
            for run in _content_runs(page, ancestor)
            if run.element not in inner_elements
        ]
        if added_runs:
            only_headings = all(run.element.tag in HEADING_TAGS for run in added_runs)
            return ancestor if only_headings and ancestor in scores else container
    return container


def best_container(page: Page, scores: dict[Element, float]) -> Element | None:
    """Return the top-scoring container, expanded to any enclosing ``article`` and to its title."""
    if not scores:
        return None
    best = max(scores, key=scores.get)
    articles = [element for element in _ancestry(best) if element.tag == "article"]
    return _expand_to_title(page, articles[-1] if articles else best, scores)


def element_path(element: Element) -> str:
    return " > ".join(ancestor.kind.step for ancestor in _ancestry(element))


def _containers_at(
    page: Page, path: str, scores: dict[Element, float]
) -> list[Element]:
    """Return the containers matching ``path``.

    If the path ends in a ``div`` or ``td`` with no class or id, only the top-scoring match is
    returned, or none if no match has a score.
    """
    steps, matches = path.split(" > "), page.elements[:1]
    for step in steps[1:]:
        matches = [
            child
            for parent in matches
            for child in parent.children
            if child.kind.step == step
        ]
    if steps[-1] not in _ANONYMOUS_STEPS:
        return matches
    return sorted(
        (element for element in matches if element in scores), key=scores.get
    )[-1:]


def _content_runs(page: Page, container: Element) -> Iterator[Run]:
    """Return a container's non-boilerplate text runs, plus the headings in an article's header."""
    runs = page.runs[container.first_run : container.end_run]
    link_excess = [0.0]
    for text, link_chars, _ in runs:
        link_excess.append(link_excess[-1] + link_chars - MENU_LINK_SHARE * len(text))

    def is_menu(element: Element) -> bool:
        start = element.first_run - container.first_run
        end = element.end_run - container.first_run
        return element.tag in _MENU_TAGS and link_excess[end] > link_excess[start]

    content_elements = set()
    stack = [(container, False)]
    while stack:
        element, in_header = stack.pop()
        if not in_header or element.tag in HEADING_TAGS:
            content_elements.add(element)
        for child in element.children:
            if child.kind.is_header and container.kind.is_article:
                stack.append((child, True))
            elif not child.kind.is_furniture and not is_menu(child):
                stack.append((child, in_header))
    return (run for run in runs if run.element in content_elements)


def extract_main_text(page: Page, host_paths: Sequence[str]) -> tuple[str, str | None]:
    """Return (text, path) for the first host path that has content.

    Falls back to the page's best container if no host path matches. If paths match but none has
    content, the page is treated as having no article.
    """
    scores = score_containers(page)
    if not scores:
        return "", None
    matches = [
        elements
        for path in host_paths
        if (elements := _containers_at(page, path, scores))
    ]
    scored_matches = (
        [element for element in elements if element in scores] for elements in matches
    )
    containers = (
        next(filter(None, scored_matches), [])
        if matches
        else [best_container(page, scores)]
    )
    if not containers:
        return "", None
    blocks = (
        run.text for container in containers for run in _content_runs(page, container)
    )
    return "\n\n".join(blocks), element_path(containers[0])


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host without user info, port or ``www.``; null if the URL has none."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
    return nullif(regexp_extract(lower(url), pattern, 1), lit(""))


def select_host_paths(pages_df: DataFrame, min_share: float = 0.2) -> DataFrame:
    """Return each host's ``paths`` with at least ``min_share`` of its votes, most votes first."""

    @batch_udf("string")
    def find_best_path(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html_slice in text_slices(batches):
            pages = map(PageParser().read, as_objects(html_slice))
            containers = (
                best_container(page, score_containers(page)) for page in pages
            )
            yield pa.array(
                [element and element_path(element) for element in containers],
                pa.string(),
            )

    best_path = find_best_path(make_valid_utf8("html"))
    page_paths_df = pages_df.select(
        extract_host("url").alias("host"), best_path.alias("path")
    )
    votes_df = materialize(
        page_paths_df.groupBy("host", "path").agg(count("*").alias("votes"))
    ).dropna()
    totals_df = votes_df.groupBy("host").agg(F.sum("votes").alias("total"))
    ranked_paths = sort_array(collect_list(struct(-col("votes"), "path")))
    return (
        join_many_to_one(votes_df, totals_df, ["host"])
        .filter(col("votes") >= min_share * col("total"))
        .groupBy("host")
        .agg(ranked_paths["path"].alias("paths"))
    )


def extract_articles(pages_df: DataFrame, min_share: float = 0.2) -> DataFrame:
    """Add the main ``text`` and its container ``path`` to each page (url, html).

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. Pages are parsed in full regardless of length or nesting depth.

    A null page, or one without content, gets an empty text and a null path. A page without a host
    uses its own best path. Ties between paths are broken by name. Duplicate rows each vote and are
    all returned. Existing ``text`` and ``path`` columns are replaced; other columns are preserved.
    """

    @batch_udf("text string, path string")
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for html_batch, host_paths in batches:
            paths = iter(host_paths.to_pylist())
            for html_slice in text_slices([html_batch]):
                parse = PageParser().read
                results = [
                    extract_main_text(parse(html), next(paths) or ())
                    for html in as_objects(html_slice)
                ]
                texts, matched_paths = (
                    pa.array(values, pa.string())
                    for values in zip(*results, strict=True)
                )
                yield make_struct_array(text=texts, path=matched_paths)

    page_struct = struct("*").alias("page")
    keyed_df = pages_df.drop("text", "path").select(
        extract_host("url").alias("host"), page_struct
    )
    joined_df = join_many_to_one(
        keyed_df, select_host_paths(pages_df, min_share), ["host"]
    )
    article = extract.asNondeterministic()(make_valid_utf8("page.html"), "paths")
    return joined_df.select("page", article.alias("article")).select(
        "page.*", "article.*"
    )
