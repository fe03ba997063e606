"""Extract the main text of web pages using tag path ratios.

Based on Wu et al., "Web News Extraction via Path Ratios" (CIKM 2013). An article's paragraphs
share a tag path from the root, which has more text and punctuation per node than any other path.
Pages are scored independently, so no site needs a template and large sites cause no data skew.

1. Aggregate text length and punctuation per tag path, excluding links and boilerplate.
2. Smooth each feature over the tree, so that headings and one-line paragraphs inherit feature
   values from the surrounding paragraphs.
3. Combine the features into one score, and select the paths close to the page's top score.
4. Include the container marked up as the article, which may hold only the headline and lead.
"""

import re
from dataclasses import dataclass, replace
from functools import partial
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwatch.llm.frames import with_batch_columns, text_or_empty
from shelfwatch.llm.html_blocks import FLOW_TAGS, HEADINGS, Element, Page, parse_page
from shelfwatch.llm.html_furniture import find_article_elements, remove_boilerplate

_PUNCTUATION = re.compile("[.,;:!?…、。，；：！？،؟।]")

# Decay factors for propagating a region's features to child and parent regions, respectively.
_INWARDS, _OUTWARDS = 0.8, 0.2

# Score multiplier outside an article container that holds most of the page's text. The penalty is
# mild because the article may continue in another container.
_OUTSIDE_ARTICLE_FACTOR = 0.75


@dataclass(eq=False, slots=True)
class _TagPath:
    """Text statistics for all elements on one tag path. Flow tags share their parent's region."""

    parent: "_TagPath | None"
    same_region: bool
    nodes: int = 0
    length: int = 0
    punctuation: int = 0

    def features(self) -> list[float]:
        """Return the total text length, text length per node, and punctuation per node."""
        num_nodes = max(1, self.nodes)
        return [
            self.length,
            self.length / num_nodes,
            (self.nodes + self.punctuation) / num_nodes,
        ]


def extract_main_text(
    pages: DataFrame, *, html_col: str = "html", threshold: float = 0.5
) -> DataFrame:
    """Add a ``text`` column containing the main text of each page.

    A block is selected if its tag path scores at least ``threshold`` times the page's top score.
    Tied paths are all selected. Blocks in the page's article container are also included; if it
    holds most of the text, scores outside it are reduced by 25%.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Null or empty pages, and pages with only boilerplate or links,
    produce an empty string. All rows are preserved, including duplicates, and an existing ``text``
    column is replaced. No shuffle is required.
    """
    return with_batch_columns(
        pages,
        text_or_empty(html_col),
        "text string",
        partial(_extract_batch, threshold),
    )


def _extract_batch(threshold: float, pages: pa.Array) -> dict:
    return {"text": [extract_page_text(page, threshold) for page in pages.to_pylist()]}


def extract_page_text(html: str, threshold: float) -> str:
    """Extract one page's main text, including a headline directly above the selected blocks."""
    page = parse_page(html)
    page = replace(page, blocks=remove_boilerplate(page))
    article = find_article_elements(page)
    path_by_element = _build_tag_paths(page, article)
    paths = list(dict.fromkeys(path_by_element.values()))
    features = zip(*(path.features() for path in paths))
    smoothed = [_smooth_scores(dict(zip(paths, feature))) for feature in features]
    scores = {
        path: prod(values[path] for values in smoothed) ** (1 / len(smoothed))
        for path in paths
    }

    min_score = threshold * max(scores.values())
    blocks = page.blocks
    if min_score <= 0:
        return ""
    weight = _OUTSIDE_ARTICLE_FACTOR if _contains_most_text(page, article) else 1
    selected = [
        i
        for i, block in enumerate(blocks)
        if block.element in article
        or min_score <= weight * scores[path_by_element[block.element]]
    ]
    if (
        selected
        and (first_idx := selected[0])
        and blocks[first_idx - 1].element.tag == "h1"
    ):
        if blocks[first_idx].element.tag not in HEADINGS:
            selected.insert(0, first_idx - 1)
    return "\n".join(blocks[i].text for i in selected)


def _contains_most_text(page: Page, article: set[Element]) -> bool:
    article_length = sum(
        len(b.text) - b.linked for b in page.blocks if b.element in article
    )
    return 2 * article_length > sum(len(b.text) - b.linked for b in page.blocks)


def _build_tag_paths(page: Page, article: set[Element]) -> dict[Element, _TagPath]:
    """Map each element to its tag path, parents first, and aggregate block statistics per path.

    Containers without a class give no indication of their role, so each starts a separate path.
    So does the detected ``article`` element, which often shares its class with sibling teasers.
    """
    containers = {element.parent for element in page.elements}
    heading_parents = {
        element.parent for element in page.elements if element.tag in HEADINGS
    }
    paths: dict[tuple, _TagPath] = {}
    path_by_element: dict[Element, _TagPath] = {}
    for element in page.elements:
        parent = path_by_element.get(element.parent)
        tag = element.tag
        is_container = element in containers
        starts_region = tag not in FLOW_TAGS or (tag == "td" and is_container)
        is_titled_section = tag == "section" and element in heading_parents
        is_unnamed = (
            starts_region
            and is_container
            and element.step == tag
            and not is_titled_section
        )
        needs_own_path = is_unnamed or (tag == "article" and element in article)
        key = (parent, element if needs_own_path else element.step)
        if key not in paths:
            paths[key] = _TagPath(parent, not starts_region)
        path_by_element[element] = paths[key]
    for block in page.blocks:
        path = path_by_element[block.element]
        path.nodes += 1
        path.length += len(block.text) - block.linked
        path.punctuation += len(_PUNCTUATION.findall(block.text))
    return path_by_element


def _smooth_scores(scores: dict[_TagPath, float]) -> dict[_TagPath, float]:
    """Propagate decayed maximum scores up and down the tree. Paths must be in parent-first order."""
    non_root_paths = list(scores)[1:]
    for path in reversed(non_root_paths):
        propagated = scores[path] * (1 if path.same_region else _OUTWARDS)
        scores[path.parent] = max(scores[path.parent], propagated)
    for path in non_root_paths:
        propagated = scores[path.parent] * (1 if path.same_region else _INWARDS)
        scores[path] = max(scores[path], propagated)
    return scores
