"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Prose has many characters per tag; menus and other boilerplate have few. Markup that signals boilerplate (a mark) only
down-weights these ratios. The ratios are smoothed to take neighbouring lines into account, then split into two
clusters; lines in the upper cluster are dense. The main text is the run of regions with a dense line that starts at
the headline. It ends at a valley in the smoothed ratios, at a series of repeated containers, or at the end of the
element that encloses the content.

Pages are processed independently, so no shuffle is needed.
"""

from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Hashable
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from erario.llm.frames import sanitize_text, text_udf
from erario.llm.html_lines import (
    AMBIGUOUS,
    FIRM,
    HEADING_TAGS,
    Container,
    Line,
    Mark,
    parse_lines,
)

# Lines with this many characters per tag always count as prose (ratio 1). The cluster threshold is clipped to the bounds.
_PROSE_CHARS_PER_TAG = 80
_THRESHOLD_BOUNDS = (0.2, 0.6)
_VALLEY_THRESHOLD = 0.03
# Shorter text below a heading may just be the site's tagline.
_MIN_TEXT_CHARS = 240

# Scoring factors for locating the article: marked text is penalized, and text below a headline is boosted.
_HINT_WEIGHT = 32
_HEADLINE_WEIGHTS = {"h1": _HINT_WEIGHT**2, "h2": _HINT_WEIGHT}


def extract_main_text(pages: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Add or replace the ``text`` column with the article extracted from each row's full ``html``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single space.
    ``smoothing`` is the standard deviation of the Gaussian kernel, in lines. Null, empty and boilerplate-only pages
    produce an empty string, and ties between candidate texts go to the first. Rows are processed independently,
    regardless of their other columns or of duplicates. Empty input produces empty output.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, smoothing) for html in pages.to_pylist()], pa.string()
        )

    return pages.withColumn(
        "text",
        text_udf(pages.sparkSession, extract_batch, "string")(sanitize_text("html")),
    )


def main_text(html: str, smoothing: float = 1.0) -> str:
    lines = parse_lines(html)
    wrapper, headline = _find_article(lines)
    ratios = tag_ratios(lines)
    weights = _line_weights(lines, wrapper)
    if headline is not None:
        ratios[headline] = 1
    if not ratios[weights == 1].any():
        return ""
    ratios *= weights
    # Average raw and smoothed ratios so that an isolated paragraph is not dropped, nor an adjacent link included.
    densities = (ratios + gaussian_smooth(ratios, smoothing)) / 2
    is_dense = dense_lines(densities, highest=densities[weights == 1].max())
    is_usable = _usable_line_mask(lines, weights, is_dense)
    regions = _find_regions(lines, np.flatnonzero(is_usable).tolist(), is_dense)
    valleys = np.flatnonzero(densities < _VALLEY_THRESHOLD).tolist()
    for region in regions:
        region.trim(valleys)
    selected = _select_content_regions(regions, headline, densities)
    return " ".join(
        lines[idx].text
        for idx in _find_content_span(selected, lines, is_usable, headline, densities)
        if is_usable[idx]
    )


def tag_ratios(lines: list[Line]) -> np.ndarray:
    """Return non-link characters per tag, relative to prose. The square root separates short paragraphs from menus."""
    return np.sqrt(
        [
            min(line.own_chars / max(line.tags, 1) / _PROSE_CHARS_PER_TAG, 1)
            for line in lines
        ]
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the midpoint between the means of the two clusters that minimize within-cluster variance."""
    sorted_values = np.sort(values)
    if len(sorted_values) == 1:
        return sorted_values[0]
    lower_sizes = np.arange(1, len(sorted_values))
    split = (
        np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2
        / (lower_sizes * (len(sorted_values) - lower_sizes))
    ).argmax() + 1
    return (sorted_values[:split].mean() + sorted_values[split:].mean()) / 2


def dense_lines(densities: np.ndarray, highest: float) -> np.ndarray:
    """Return a mask of the lines in the upper cluster, which always includes the ``highest`` unmarked density."""
    return densities >= min(
        np.clip(two_means_threshold(densities), *_THRESHOLD_BOUNDS), highest
    )


def _find_article(lines: list[Line]) -> tuple[Mark | None, int | None]:
    """Return the innermost mark enclosing the article (a wrapper rather than boilerplate) and the headline's index.

    Lines are grouped by mark, with one group for unmarked lines. Each group is scored by text length and best headline.
    """
    indices_by_mark = defaultdict(list)
    best = (0, None, None)
    for idx, line in enumerate(lines):
        if line.own_chars or line.element.block in HEADING_TAGS:
            indices_by_mark[line.element.mark].append(idx)
    for mark, line_indices in indices_by_mark.items():
        prose_lengths = [
            lines[idx].own_chars
            for idx in line_indices
            if lines[idx].element.block not in HEADING_TAGS
        ]
        headline = _find_headline(lines, line_indices)
        heading_tag = None if headline is None else lines[headline].element.block
        score = (sum(prose_lengths) + (mark is None)) * _HEADLINE_WEIGHTS.get(
            heading_tag, 1
        )
        if mark and mark.weight == FIRM:
            score *= (
                heading_tag == "h1"
                and (len(prose_lengths) > 1 or sum(prose_lengths) > _MIN_TEXT_CHARS)
            ) / _HINT_WEIGHT
        elif mark and mark.weight < AMBIGUOUS:
            score *= (
                heading_tag is not None
                or (mark.tag in ("form", "article") and len(prose_lengths) > 1)
            ) / _HINT_WEIGHT
        if score > best[0]:
            best = score, mark, headline
    return best[1:]


def _find_headline(lines: list[Line], line_indices: list[int]) -> int | None:
    """Return the index of the best ``h1``, preferring one inside an article, then the one with the most text below it.

    Without an ``h1``, fall back to the first ``h2``, but only if little text precedes it.
    """
    char_offsets = np.cumsum(
        [0, *(lines[idx].own_chars for idx in line_indices)]
    ).tolist()
    for heading_tag in _HEADLINE_WEIGHTS:
        candidates = [
            pos
            for pos, idx in enumerate(line_indices)
            if lines[idx].element.block == heading_tag
        ]
        if candidates and heading_tag == "h2":
            return (
                line_indices[candidates[0]]
                if char_offsets[candidates[0]] < _PROSE_CHARS_PER_TAG
                else None
            )
        if candidates:
            chars_below = {
                pos: char_offsets[end] - char_offsets[pos + 1]
                for pos, end in pairwise([*candidates, len(line_indices)])
            }
            return line_indices[
                max(
                    candidates,
                    key=lambda pos: (
                        bool(lines[line_indices[pos]].element.article),
                        chars_below[pos],
                    ),
                )
            ]
    return None


def _line_weights(lines: list[Line], wrapper: Mark | None) -> np.ndarray:
    """Return the product of the enclosing marks' weights for each line, ignoring marks that also enclose the article."""
    cumulative_weights = {None: 1.0}
    while wrapper:
        cumulative_weights[wrapper], wrapper = 1.0, wrapper.outer
    for line in lines:
        unresolved, mark = [], line.element.mark
        while mark not in cumulative_weights:
            unresolved.append(mark)
            mark = mark.outer
        for mark in reversed(unresolved):
            cumulative_weights[mark] = mark.weight * cumulative_weights[mark.outer]
    return np.array([cumulative_weights[line.element.mark] for line in lines])


def _usable_line_mask(
    lines: list[Line], weights: np.ndarray, is_dense: np.ndarray
) -> np.ndarray:
    """Return a mask of unmarked lines, plus lines under any mark whose text is mostly dense despite the penalty."""
    net_prose_chars = Counter()
    marked_indices = np.flatnonzero(weights < 1).tolist()
    for idx in marked_indices:
        is_prose = is_dense[idx] and weights[idx] >= _THRESHOLD_BOUNDS[0]
        net_prose_chars[lines[idx].element.mark] += len(lines[idx].text) * (
            1 if is_prose else -1
        )
    is_usable = weights == 1
    is_usable[marked_indices] = [
        net_prose_chars[lines[idx].element.mark] > 0 for idx in marked_indices
    ]
    return is_usable


@dataclass(eq=False)
class _Region:
    """The usable lines of an article, or of a container and its same-style siblings, excluding link lists."""

    boxes: dict[Container, None] = field(default_factory=dict)
    lines: list[int] = field(default_factory=list)
    dense: list[int] = field(default_factory=list)
    dense_chars: int = 0
    paragraphs: int = 0

    @property
    def box(self) -> Container:
        return next(iter(self.boxes))

    @property
    def tag(self) -> str:
        return self.box.style[0]

    @property
    def is_series(self) -> bool:
        """Whether the region consists of repeated multi-line containers, such as comments or teasers."""
        return self.tag != "section" and len(self.lines) >= 2 * len(self.boxes) > 2

    @property
    def claim(self) -> float:
        return self.dense_chars * (
            _HINT_WEIGHT
            if self.tag == "article"
            else 1 / _HINT_WEIGHT if self.is_series else 1
        )

    def is_text_from(self, headline: int, densities: np.ndarray) -> bool:
        """Return whether the headline introduces body text, rather than being a site title above a menu."""
        next_dense = next((idx for idx in self.dense if idx > headline), len(densities))
        has_body = self.dense_chars > _MIN_TEXT_CHARS and not _has_valley(
            densities, headline, next_dense
        )
        return has_body or self.tag == "article"

    def trim(self, valleys: list[int]) -> None:
        """Drop leading and trailing lines separated from the dense lines by a valley. Articles are not trimmed."""
        first = bisect(valleys, self.dense[0])
        last = bisect(valleys, self.dense[-1])
        self.lines = [
            idx
            for idx in self.lines
            if self.tag == "article" or first <= bisect(valleys, idx) <= last
        ]

    def holds(self, idx: int) -> bool:
        return self.box.start <= idx < next(reversed(self.boxes)).end


def _find_regions(
    lines: list[Line], usable_indices: list[int], is_dense: np.ndarray
) -> list[_Region]:
    """Return the regions that contain a dense line, sorted by their first dense line."""
    regions = defaultdict(_Region)
    for idx in usable_indices:
        line = lines[idx]
        if not line.is_link_list:
            region = regions[
                line.element.article or _sibling_group_key(line.element.container)
            ]
            region.boxes[line.element.article or line.element.container] = None
            region.lines.append(idx)
            region.paragraphs += line.element.block not in HEADING_TAGS
            if is_dense[idx]:
                region.dense.append(idx)
                region.dense_chars += line.own_chars
    return sorted(
        (region for region in regions.values() if region.dense),
        key=lambda region: region.dense[0],
    )


def _sibling_group_key(container: Container) -> Hashable:
    is_plain = container.style in (("div", None), ("td", None)) and container.lines > 1
    return container if is_plain else (container.parent, container.style)


def _select_content_regions(
    regions: list[_Region], headline: int | None, densities: np.ndarray
) -> list[_Region]:
    """Select the primary content region and the adjacent regions on either side that continue it."""
    candidates = [
        region for region in regions if headline is None or region.lines[-1] > headline
    ] or regions
    if not candidates:
        return []
    headline_regions = [
        region
        for region in candidates
        if headline in region.lines and region.is_text_from(headline, densities)
    ]
    primary = max(headline_regions or candidates, key=lambda region: region.claim)
    selected = [primary]
    first = primary.lines[0]
    last = primary.lines[-1]
    for region in reversed(candidates[: candidates.index(primary)]):
        if _has_valley(densities, region.lines[-1], first) or not (
            headline in region.lines or _is_continuation(primary, region)
        ):
            break
        selected.append(region)
        first = min(first, region.lines[0])
    for region in candidates[candidates.index(primary) + 1 :]:
        if region.lines[-1] > last and (
            _has_valley(densities, last, region.dense[0])
            or not _is_continuation(primary, region)
        ):
            break
        selected.append(region)
        primary = region if primary.paragraphs <= 1 < region.paragraphs else primary
        last = max(last, region.lines[-1])
    return selected


def _is_continuation(text: _Region, other: _Region) -> bool:
    """Return whether a neighbouring region continues ``text``. A single paragraph before longer text is a teaser."""
    if other.box.is_named_as_text and not other.holds(text.lines[0]):
        return True
    if text.paragraphs <= 1 and other.dense_chars > text.dense_chars:
        return not other.is_series
    if text.tag in ("article", "main", "section"):
        are_sibling_sections = (
            text.tag == other.tag == "section" and text.box.parent is other.box.parent
        )
        return (
            are_sibling_sections
            or text.holds(other.lines[0])
            or (text.tag == "section" and other.holds(text.lines[0]))
        )
    return not other.is_series


def _has_valley(densities: np.ndarray, start: int, end: int) -> bool:
    return (densities[start:end] < _VALLEY_THRESHOLD).any()


def _find_content_span(
    selected: list[_Region],
    lines: list[Line],
    is_usable: np.ndarray,
    headline: int | None,
    densities: np.ndarray,
) -> range:
    """Return the line range covering the selected regions, starting at the headline if it is close above them.

    The span extends to adjacent content within the regions' containers, such as a table. Adjacent link lists are
    included only inside an article.
    """
    if not selected:
        return range(0)
    first_region = min(selected, key=lambda region: region.lines[0])
    last_region = max(selected, key=lambda region: region.lines[-1])

    def extend_boundary(region: _Region, idx: int, step: int) -> int:
        while (
            0 <= (next_idx := idx + step) < len(lines)
            and is_usable[next_idx]
            and region.holds(next_idx)
        ):
            in_cell = (
                lines[next_idx].element.container.style[0] == "td"
                and not lines[next_idx].is_link_list
            )
            if not (in_cell or region.tag == "article"):
                break
            idx = next_idx
        return idx

    first = extend_boundary(first_region, first_region.lines[0], -1)
    last = extend_boundary(last_region, last_region.lines[-1], 1)
    if headline is not None and not _has_valley(densities, headline, first):
        first = min(first, headline)
    return range(first, last + 1)
