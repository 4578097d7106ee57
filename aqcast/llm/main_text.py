"""Main text extraction from HTML pages, based on the line-block distribution.

With markup stripped, an article is a run of long, closely spaced lines, while other text is short
or separated by blank lines. Summing line lengths over a sliding window gives a text density curve
that rises sharply where the article starts and drops to zero where it ends. The text in between is
kept. If the curve has several dense segments, the page's headline determines which of them belong
to the article. The curve covers all text except boilerplate; ``article`` and ``main`` elements are
only used to split, select and extend its segments.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from aqcast.llm.batches import sanitize_text, make_text_udf
from aqcast.llm.html_lines import (
    Container,
    Line,
    Region,
    count_blank_lines_between,
    extract_text_lines,
)


@dataclass(frozen=True)
class ExtractionConfig:
    """Settings for main text extraction.

    Attributes:
        window: Number of lines per block. This many consecutive blank lines end a segment.
        surge: Minimum number of characters in a block for its segment to count as dense.
        least_share: Minimum size of a dense segment, as a fraction of the page's largest segment.
            The largest always counts as dense, so that very short articles are still found.
    """

    window: int = 3
    surge: int = 160
    least_share: float = 0.4


def extract_main_text(
    pages_df: DataFrame,
    config: ExtractionConfig = ExtractionConfig(),
    html_column: str = "html",
) -> DataFrame:
    """Add a ``text`` column with the main text extracted from each row's full page.

    Text blocks appear in page order, one per line, with character references decoded and whitespace
    collapsed to single spaces. The text is empty if the page is null, empty, or contains only
    markup and boilerplate. Segments of equal size are all kept, unless a headline breaks the tie.
    Rows are processed independently, so duplicate rows get identical text and empty input gives
    empty output. An existing ``text`` column is overwritten; all other columns pass through.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, config) for html in htmls.to_pylist()], pa.string()
        )

    return pages_df.withColumn(
        "text", make_text_udf(extract_batch, "string")(sanitize_text(html_column))
    )


def extract_page_text(html: str, config: ExtractionConfig = ExtractionConfig()) -> str:
    """Return the main text of a single page."""
    lines = _insert_blank_lines(
        _remove_boilerplate(extract_text_lines(html)), config.window
    )
    if not lines:
        return ""
    lengths = [len(line.text) if line else 0 for line in lines]
    dense_spans = set(find_content_spans(lengths, config))
    segments = [
        _Segment(
            [line for line in lines[start:stop] if line], (start, stop) in dense_spans
        )
        for start, stop, _ in _find_nonzero_spans(lengths, config.window)
    ]
    segments = _select_candidate_segments(segments, config)
    selected = _extract_article_by_headline(segments, config) or _flatten_lines(
        s for s in segments if s.surges
    )
    return "\n".join(line.text for line in _expand_selection(selected, segments))


def find_content_spans(
    lengths: list[int], config: ExtractionConfig
) -> Iterator[tuple[int, int]]:
    """Yield the (start, stop) line range of each dense segment.

    A range starts where the curve leaves zero, to include the headline, and ends where it returns.
    """
    spans = list(_find_nonzero_spans(lengths, config.window))
    sizes = [sum(lengths[start:stop]) for start, stop, _ in spans]
    max_size = max(sizes, default=0)
    for (start, stop, peak), size in zip(spans, sizes):
        if (
            size == max_size
            or peak >= config.surge
            and size >= config.least_share * max_size
        ):
            yield start, stop


def _find_nonzero_spans(
    lengths: list[int], window: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, stop, peak) for each span where the sliding sum of lengths is non-zero."""
    prefix_sums = [0, *accumulate(lengths + [0] * window)]
    window_sums = (
        prefix_sums[i + window] - prefix_sums[i] for i in range(len(lengths))
    )
    start = 0
    for has_text, run in groupby(window_sums, bool):
        run_sums = list(run)
        if has_text:
            yield start, start + len(run_sums), max(run_sums)
        start += len(run_sums)


class _Segment:
    """A run of lines between two zeros of the density curve.

    Attributes:
        surges: Whether the segment is dense, as determined by ``find_content_spans``.
        style: The container style that accounts for the most text in the segment.
        story: The story region, if any: the enclosing ``article`` or ``main`` with a headline.
    """

    def __init__(self, lines: list[Line], is_dense: bool):
        self.lines, self.surges = lines, is_dense
        self.headline = next((line for line in lines if line.is_headline), None)
        chars_by_style = Counter()
        for line in lines:
            chars_by_style[line.container.style] += len(line.text)
        self.size = chars_by_style.total()
        self.style = max(chars_by_style, key=chars_by_style.get)
        self.story = _find_story_region(lines[0].content)


def _find_story_region(region: Region | None) -> Region | None:
    """Return the region if it has a headline, else its enclosing ``main`` if that has one."""
    if region is None or region.has_headline:
        return region
    parent = region.outer
    return parent if parent and parent.tag == "main" and parent.has_headline else None


def _flatten_lines(segments: Iterable[_Segment]) -> list[Line]:
    return [line for segment in segments for line in segment.lines]


def _has_long_lines(lines: list[Line], config: ExtractionConfig) -> bool:
    return sum(2 * len(line.text) >= config.surge for line in lines) > 1


def _select_candidate_segments(
    segments: list[_Segment], config: ExtractionConfig
) -> list[_Segment]:
    """Return the segments in story regions if text density confirms the markup, else all segments.

    The markup is confirmed if a story region has a dense segment and no dense segment elsewhere
    has a headline. An ``article`` too short to be dense needs body text under its headline, and is
    only preferred over dense segments with at most one long line.
    """
    for tags in (("article",), ("article", "main")):
        candidates = [s for s in segments if s.story and s.story.tag in tags]
        other_dense = [s for s in {*segments} - {*candidates} if s.surges]
        if any(s.headline or s.story for s in other_dense):
            continue
        if any(s.surges for s in candidates):
            return candidates
        has_body = any(
            line.article and not line.is_heading for line in _flatten_lines(candidates)
        )
        if has_body and not any(_has_long_lines(s.lines, config) for s in other_dense):
            return candidates
    return segments


def _expand_selection(selected: list[Line], segments: list[_Segment]) -> list[Line]:
    """Return the selected lines plus those that the markup associates with the main text.

    This adds the headline and dense articles of each dense story region, the largest segment if it
    is marked up as content outside any story region, and the rest of any partly selected
    ``article``. If no dense segment has a headline or story region, story regions need not be dense.
    """
    dense_segments = [s for s in segments if s.surges]
    largest = max(segments, key=attrgetter("size"))
    dense_stories = {s.story for s in dense_segments}
    has_dense_headline = any(s.headline or s.story for s in dense_segments)

    def should_include(segment: _Segment) -> bool:
        if segment.story and segment.headline:
            return segment.story in dense_stories or not has_dense_headline
        if segment.story and segment.lines[0].article:
            return segment.surges or not has_dense_headline
        return (
            segment is largest
            and not segment.story
            and segment.lines[0].content is not None
        )

    expanded = selected + _flatten_lines(filter(should_include, segments))
    line_numbers = {line.number for line in expanded}
    articles = {line.article for line in expanded} - {None}
    return [
        line
        for line in _flatten_lines(segments)
        if line.number in line_numbers or line.article in articles
    ]


def _find_lead_segments(
    segments: list[_Segment], config: ExtractionConfig
) -> list[_Segment]:
    """Return the segments most likely to belong to the article.

    These form a run that starts at a headline, shares one style and container, and has several long
    lines and enough text to count as dense. Falls back to the largest segment if no run qualifies.
    """
    runs, stop = [], 0
    for segment in segments:
        if segment.headline:
            runs.append([segment])
            stop = _find_common_container(segment.headline, segment.lines[-1]).stop
        elif segment.lines[0].number < stop and segment.style == runs[-1][0].style:
            runs[-1].append(segment)

    def score_run(run: list[_Segment]) -> int:
        return (
            sum(s.size for s in run)
            if _has_long_lines(_flatten_lines(run), config)
            else 0
        )

    best_run = max(runs, key=score_run, default=[])
    largest = max(segments, key=attrgetter("size"))
    return (
        best_run
        if score_run(best_run) > config.least_share * largest.size
        else [largest]
    )


def _find_common_container(first: Line, last: Line) -> Container:
    """Return the innermost container that encloses both lines."""
    container = first.container
    while container.stop <= last.number:
        container = container.outer
    return container


def _extract_article_by_headline(
    segments: list[_Segment], config: ExtractionConfig
) -> list[Line]:
    """Return the article's lines, or an empty list if its headline is missing or ambiguous.

    Embedded boxes can split an article into several segments. Segments in the style of the lead are
    treated as continuations, up to the end of the container that encloses the headline and the
    lead. Other dense segments are treated as comments or sidebars.
    """
    lead = _find_lead_segments(segments, config)
    start = segments.index(lead[0])
    style = lead[0].style
    while start and not segments[start].headline and segments[start].style == style:
        start -= 1
    first_segment, *remaining = segments[start:]
    is_ambiguous = any(
        s.surges and s.headline and s.style == style
        for s in {*segments} - {first_segment}
    )
    has_own_heading = first_segment not in lead and remaining[0].lines[0].is_heading
    if not first_segment.headline or is_ambiguous or has_own_heading:
        return []

    *_, last_lead_line = (
        line for line in _flatten_lines(lead) if line.container.style == style
    )
    stop = _find_common_container(first_segment.headline, last_lead_line).stop
    continuations = (
        s for s in remaining if any(line.container.style == style for line in s.lines)
    )
    # The first comment of a thread can follow the article too closely to start a new segment.
    other_styles = {segment.style for segment in remaining} - {style}
    line_numbers = {
        line.number
        for line in _flatten_lines([first_segment, *continuations])
        if line.number <= last_lead_line.number
        or line.number < stop
        and line.container.style not in other_styles
    }
    return [line for line in _flatten_lines(segments) if line.number in line_numbers]


def _remove_boilerplate(lines: list[Line]) -> list[Line]:
    """Drop the lines that the markup identifies as boilerplate.

    Length alone cannot distinguish a long footer or comment from a short article.
    """
    n_chars = sum(len(line.text) for line in lines)

    def is_page_wrapper(region: Region) -> bool:
        return (
            region.has_headline
            and region.tag != "header"
            and region.n_chars > 0.6 * n_chars
        )

    def is_link_list(line: Line) -> bool:
        return line.n_link_chars > len(line.text) / 2 and not line.is_prose

    return [
        line
        for line in lines
        if (line.furniture is None or is_page_wrapper(line.furniture))
        and not is_link_list(line)
    ]


def _insert_blank_lines(lines: list[Line], window: int) -> list[Line | None]:
    """Insert blank lines as ``None``. An ``article`` or ``main`` boundary always ends a segment."""
    spaced_lines = lines[:1]
    for previous, line in pairwise(lines):
        if line.content is not previous.content:
            n_blank = window
        else:
            n_blank = count_blank_lines_between(previous, line, window)
        spaced_lines += [None] * n_blank + [line]
    return spaced_lines
