"""Main text extraction from web pages using tag-path ratios (Wu et al., "Web News Extraction via Path Ratios", 2013).

The blocks of an article share a tag path from the root, and that path is rich in text and punctuation. Both counts are
aggregated per path and combined into a score. Scores are smoothed over the tree so that headings and lists benefit from
adjacent paragraphs, and paths scoring close to the maximum are kept. Each page is processed independently.
"""

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tillhouse.llm.html_blocks import CONTAINER_TAGS, Block, Element, parse_blocks
from tillhouse.llm.workers import ship_library

# Tags and class/id/role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion
    foot footer gdpr login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup
    promo recommended related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
# Classes with these prefixes describe an element's state or topic rather than its role.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DIGITS = re.compile(r"\d+")
_PUNCTUATION = ".,;:!?…。，、；：！？،؛؟।"

_MIN_RELATIVE_SCORE = 0.5
_SCORE_DEPTH_DECAY = 0.9
_OUTSIDE_REGION_WEIGHT = 0.1
_MAX_LINK_DENSITY = 0.7


@dataclass(eq=False, slots=True)
class _Path:
    """A tag path with aggregate statistics for its blocks. ``container`` is its prefix up to the last container."""

    tag: str
    parent: "_Path | None" = None
    container: "_Path | None" = None
    article: "_Path | None" = None
    is_furniture: bool = False
    chars: int = 0
    link_chars: float = 0.0
    marks: int = 0
    places: set[Element] = field(default_factory=set)
    positions: list[int] = field(default_factory=list)

    def fused_ratio(self) -> float:
        """Score text and punctuation per container, penalising teasers and comments, which span many containers."""
        text_chars = self.chars - self.link_chars
        punctuation = (self.marks + 1) * (1 - self.link_chars / self.chars)
        return math.sqrt(max(text_chars * punctuation, 0)) / len(self.places)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the article in ``html``, excluding menus, adverts, comments and other boilerplate.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in page order with a
    blank line. Null, empty and boilerplate-only pages yield an empty string. Malformed markup never raises an error.
    """

    def extract_batch(html: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "") for page in html], pa.string())

    ship_library(pages.sparkSession)
    return pages.withColumn(
        "text", arrow_udf(extract_batch, "string")(make_valid_utf8("html"))
    )


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    blocks, elements = parse_blocks(html)
    element_paths, element_containers = _trace_paths(
        elements, _find_article_wrappers(blocks, elements)
    )
    blocks = [
        block for block in blocks if not element_paths[block.element].is_furniture
    ]
    for position, block in enumerate(blocks):
        path = element_paths[block.element]
        path.positions.append(position)
        path.chars += len(block.text)
        # An article's title often links to the article itself.
        path.link_chars += (
            0
            if path.tag == "h1" and path.article
            else len(block.text) * block.link_share
        )
        path.marks += sum(map(block.text.count, _PUNCTUATION))
        path.places.add(element_containers[block.element])
    scores = _smoothed_scores(list(dict.fromkeys(element_paths.values())))
    threshold = _MIN_RELATIVE_SCORE * max(scores.values(), default=0)
    return "\n\n".join(
        block.text
        for block in blocks
        if scores.get(element_paths[block.element], -1) >= threshold
    )


def _smoothed_scores(paths: list[_Path]) -> dict[_Path, float]:
    """Score each path whose text is below the link density limit. ``paths`` must list parents before children.

    The best path's score propagates to the other paths in its region. Paths outside the region are down-weighted.
    """
    text_paths = [
        path for path in paths if path.link_chars < _MAX_LINK_DENSITY * path.chars
    ]
    if not text_paths:
        return {}
    article_paths = [path for path in text_paths if path.article]
    headline = next(
        (path for path in (*article_paths, *text_paths) if path.tag == "h1"), None
    )
    expected_paths = (
        _descendant_depths(_headline_region(headline, text_paths), paths)
        if headline
        else {}
    )
    best = max(
        article_paths or text_paths,
        key=lambda path: path.fused_ratio()
        * (1 if path in expected_paths else _OUTSIDE_REGION_WEIGHT),
    )
    region = _region_of(best)
    if headline and region in _headline_container_paths(headline, paths):
        region = headline.container
    depths = _descendant_depths(region, paths)
    best_score = best.fused_ratio()

    def score_path(path: _Path) -> float:
        is_intro = (
            headline
            and path.container is headline.container
            and path.positions < best.positions
        )
        if depths.get(path) == 0 or is_intro and path.positions >= headline.positions:
            return best_score
        if path in depths and region.parent:
            return min(
                best_score,
                path.fused_ratio()
                + best_score
                * _propagation_weight(best, path, depths[path] - depths[best]),
            )
        return min(best_score, path.fused_ratio()) * _OUTSIDE_REGION_WEIGHT

    return {path: score_path(path) for path in text_paths}


def _region_of(best: _Path) -> _Path:
    """Return the path's enclosing article, or else its nearest container that is neither repeated nor a section."""
    if best.article and best.article.tag == "article":
        return best.article
    region, containers = best.container, best.places
    while (
        len(containers) > 1 or region.tag == "section"
    ) and region.parent.container.parent:
        region, containers = region.parent.container, {
            container.parent for container in containers
        }
    return region


def _headline_container_paths(headline: _Path, paths: list[_Path]) -> dict[_Path, int]:
    """Return path depths in the headline's container, or ``{}`` if it is the body or has text before the headline."""
    depths = (
        _descendant_depths(headline.container, paths)
        if headline.container.parent
        else {}
    )
    return (
        {}
        if any(
            path.positions and path.positions < headline.positions for path in depths
        )
        else depths
    )


def _propagation_weight(best: _Path, path: _Path, relative_depth: int) -> float:
    """Return a weight that decays with depth, is low for repeated trailing containers and is 0 for bare containers."""
    if path.container is best.container:
        return 1
    if path.container is path:
        return 0
    is_trailing = (
        path.positions[0] > best.positions[-1] and path.container.tag != "section"
    )
    return _SCORE_DEPTH_DECAY ** max(relative_depth, 0) / (
        len(path.places) ** 2 if is_trailing else 1
    )


def _headline_region(headline: _Path, text_paths: list[_Path]) -> _Path:
    """Return the expected content region: the headline's article, or the container it shares with the next text."""
    following = text_paths[text_paths.index(headline) + 1 :]
    return headline.article or _common_container(
        headline, following[0] if following else headline
    )


def _descendant_depths(region: _Path, paths: list[_Path]) -> dict[_Path, int]:
    """Map ``region`` and its descendant paths to their depth below it, counted in containers."""
    depths = {region: 0}
    for path in paths:
        if path.parent in depths:
            depths[path] = depths[path.parent] + (path.container is path)
    return depths


def _common_container(left: _Path, right: _Path) -> _Path:
    ancestors = set()
    while left:
        ancestors.add(left)
        left = left.parent
    while right not in ancestors:
        right = right.parent
    return right.container


def _find_article_wrappers(
    blocks: list[Block], elements: list[Element]
) -> set[Element]:
    """Find elements that wrap the whole article and are therefore exempt from the boilerplate tag and keyword rules."""
    char_counts = Counter()
    for block in blocks:
        char_counts[block.element] += len(block.text)
    total_chars = char_counts.total()
    content_ancestors = {
        element for element in elements if element.tag in ("h1", "main")
    }
    for element in reversed(elements):
        char_counts[element.parent] += char_counts[element]
        if element in content_ancestors:
            content_ancestors.add(element.parent)
    large_elements = {
        element
        for element in elements
        if element.tag in ("div", "form") and 2 * char_counts[element] > total_chars
    }
    return large_elements & content_ancestors


def _trace_paths(
    elements: list[Element], wrappers: set[Element]
) -> tuple[dict[Element, _Path], dict[Element, Element]]:
    """Map each element to its tag path and to its nearest container.

    A container's class is part of the path. A ``div`` with several children and no class gets its own path.
    """
    body, root = elements[0], _Path("body")
    root.container = root
    element_paths = {body: root}
    element_containers = {body: body}
    path_cache = {}
    child_counts = Counter(element.parent for element in elements)
    for element in elements[1:]:
        parent = element_paths[element.parent]
        tag = element.tag
        label = _DIGITS.sub(
            "",
            " ".join(
                element.attributes.get(name, "") for name in ("class", "id", "role")
            ),
        )
        is_container = (
            tag in CONTAINER_TAGS or tag == "td" and child_counts[element] > 0
        )
        is_boilerplate = (
            parent.is_furniture
            or element not in wrappers
            and _is_boilerplate(tag, label, parent)
        )
        is_unique = tag == "div" and child_counts[element] > 1 and not label.strip()
        key = (
            element
            if is_unique
            else (
                parent,
                tag,
                label if is_container else "",
                is_container,
                is_boilerplate,
            )
        )
        if key not in path_cache:
            path = path_cache[key] = _Path(
                tag, parent, parent.container, parent.article, is_boilerplate
            )
            if is_container:
                path.container = path
            if tag in ("article", "main") or element.attributes.get("role") in (
                "article",
                "main",
            ):
                path.article = path
        element_paths[element], element_containers[element] = path_cache[key], (
            element if is_container else element_containers[element.parent]
        )
    return element_paths, element_containers


def _is_boilerplate(tag: str, label: str, parent: _Path) -> bool:
    """Detect boilerplate by tag and label. Article headers hold the title and are kept; nested articles are comments."""
    words = {word.lower() for word in _WORD.findall(_DESCRIPTIVE_CLASS.sub("", label))}
    if (
        (tag == "header" or "header" in words)
        and not parent.article
        and words.isdisjoint(("article", "entry", "post"))
    ):
        return True
    if tag == "article" and parent.article and parent.article.tag == "article":
        return True
    return (
        tag in _BOILERPLATE_TAGS
        or tag != "main"
        and not words.isdisjoint(_BOILERPLATE_WORDS)
    )
