"""Extract the main content of web pages using tag-path ratios.

Based on Wu et al., "Web News Extraction via Path Ratios" (2013). Article blocks share a tag path
from the root and are rich in text and punctuation, unlike boilerplate such as menus and notices.
Pages are processed independently, so the job runs in a single pass without a shuffle.
"""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstar.llm.frames import text_or_empty
from tillstar.llm.words import map_texts

# Just below 0.5, because smoothing raises the best path's neighbours to half of its score.
THRESHOLD = 0.45

# HTML tags grouped by role. All other tags are treated as inline and only contribute their text.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "button iframe noscript script select style svg template textarea title".split()
)
_HEADING_TAGS = "h1 h2 h3 h4 h5 h6".split()
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | set(
    "article center div form header main section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    "address blockquote body caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hgroup hr li ol p pre summary table tbody tfoot th thead tr ul".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role attribute that suggest boilerplate.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])"
    r"(ad|advert|advertisement|banner|breadcrumb|comment|complementary|consent|contentinfo|cookie"
    r"|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo"
    r"|related|replies|reply|share|sidebar|social|sponsor|sponsored|subscribe|widget)s?(?![a-z])"
)
_HEADER_NAME = re.compile(
    r"(?<![a-z])(?<!article-)(?<!entry-)(?<!post-)header(?![a-z])"
)
_ADVERT_NAME = re.compile(r"(?<![a-z])(ad|advert|advertisement|promo)s?(?![a-z])")
# Modifier classes such as "with-sidebar" or "category-social" don't describe the element's role.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(category|has|no|tag|with)-\S*")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_TRUNCATED_MARKUP = re.compile(r"<[a-zA-Z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_PUNCTUATION = re.compile("[.,;:!?。、，！？]")


class _TagPath(NamedTuple):
    """A tag path, where ``region`` is the path id of the enclosing article or container.

    ``furniture`` marks the last element as known boilerplate. ``suspect`` marks it as possible
    boilerplate: a form, or an element whose class, id or role contains a boilerplate keyword.
    """

    parent: int
    tag: str
    region: int
    furniture: bool
    suspect: bool
    in_article: bool


class _Element(NamedTuple):
    tag: str
    path: int
    unseen: bool
    in_link: bool
    in_advert: bool


def extract_main_text(
    pages: DataFrame,
    *,
    threshold: float = THRESHOLD,
    html_column: str = "html",
    text_column: str = "text",
) -> DataFrame:
    """Add or replace ``text_column`` with the result of ``main_text`` on each full page.

    Null, empty and textless pages yield an empty string. Malformed HTML is parsed on a best-effort
    basis. Extraction is deterministic, other columns are preserved and empty input returns no rows.
    """

    def extract(batch: pa.Array) -> pa.Array:
        raw_pages = batch.cast(pa.large_binary()).to_pylist()
        texts = [
            main_text(raw_page.decode(errors="replace"), threshold)
            for raw_page in raw_pages
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn(
        text_column, map_texts(extract, "string", text_or_empty(html_column))
    )


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return the text of blocks whose tag path scores at least ``threshold`` times the top score.

    Blocks are kept in document order and separated by blank lines. Character references are
    decoded, and runs of whitespace within a block are collapsed to a single space.
    """
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    scores = _score_paths(parser.paths, parser.blocks)
    is_content = (scores > 0) & (scores >= threshold * scores.max())
    return "\n\n".join(text for path, text, _ in parser.blocks if is_content[path])


def _score_paths(
    paths: list[_TagPath], blocks: list[tuple[int, str, int]]
) -> np.ndarray:
    """Aggregate text length and punctuation per path, then smooth and combine them into a score."""
    totals = np.zeros((len(paths), 4))
    for path, text, link_length in blocks:
        totals[path] += (1, len(text), len(_PUNCTUATION.findall(text)), link_length)
    n_blocks, n_chars, n_punctuation, n_link_chars = totals.T
    counts = np.column_stack([n_chars, n_punctuation + 1])
    ratios = np.hstack([counts, counts / n_blocks.clip(1)[:, None]])

    _, tags, regions, _, _, in_article = map(np.array, zip(*paths))
    is_prose = (2 * n_link_chars <= n_chars) | (
        in_article & np.isin(tags, ["p", *_HEADING_TAGS])
    )
    eligible = (
        (n_blocks > 0) & is_prose & ~_flag_boilerplate_paths(paths, n_chars * is_prose)
    )
    ratios[~eligible] = 0

    # Average each path's ratios with the highest nearby, so headings and short lists are retained.
    local_max = np.zeros_like(ratios)
    np.maximum.at(local_max, regions, ratios)
    for path_id, path in enumerate(paths):
        if path.region != path_id or paths[path.parent].region:
            local_max[path_id] = np.maximum(local_max[path_id], local_max[path.parent])
    # An article that contains the headline is the main content, regardless of its length.
    headlines = eligible & (tags == "h1")
    if (headlines & in_article).any():
        eligible &= in_article
    else:
        local_max[headlines] = ratios.max(axis=0)
    return eligible * ((ratios + local_max) / 2).prod(axis=1) ** (1 / ratios.shape[1])


def _flag_boilerplate_paths(paths: list[_TagPath], prose_len: np.ndarray) -> np.ndarray:
    """Return a mask of boilerplate paths, given the prose length of each path.

    Some sites wrap the whole page in a form or in a container named after its sidebar. If no
    headline would otherwise remain, a suspect path that contains a headline and most of the other
    prose is treated as a page wrapper rather than boilerplate.
    """
    parents, tags, _, boilerplate, suspect, _ = map(np.array, zip(*paths))
    headlines = (tags == "h1") & (prose_len > 0)
    excluded = _within(paths, boilerplate | suspect)
    if (headlines & ~excluded).any():
        return excluded
    subtree_totals = np.column_stack([headlines, prose_len * ~headlines])
    subtree_totals[_within(paths, boilerplate)] = 0
    for path_id in range(len(paths) - 1, 0, -1):
        subtree_totals[parents[path_id]] += subtree_totals[path_id]
    subtree_headlines, subtree_prose_len = subtree_totals.T
    is_wrapper = (subtree_headlines > 0) & (
        2 * subtree_prose_len > subtree_prose_len[0]
    )
    return _within(paths, boilerplate | (suspect & ~is_wrapper))


def _within(paths: list[_TagPath], mask: np.ndarray) -> np.ndarray:
    """Propagate ``mask`` to descendant paths, clearing it at ``body`` and ``main`` elements."""
    flagged = mask.tolist()
    for path_id, (parent, tag, *_) in enumerate(paths):
        flagged[path_id] = (flagged[path_id] or flagged[parent]) and tag not in (
            "body",
            "main",
        )
    return np.array(flagged)


def _normalize_attribute_values(values: dict[str, str], *attributes: str) -> str:
    """Join the given attributes' values, split camel case, lower-case and drop modifier classes."""
    joined = " ".join(
        values[attribute] for attribute in attributes if attribute in values
    )
    return joined and _MODIFIER_CLASS.sub(
        "", _CAMEL_CASE_BOUNDARY.sub("-", joined).lower()
    )


class _PageParser(HTMLParser):
    """Parser that collects tag ``paths`` and ``blocks`` of (path id, text, link text length)."""

    def __init__(self) -> None:
        super().__init__()
        self.paths = [
            _TagPath(0, "", 0, furniture=False, suspect=False, in_article=False)
        ]
        self.blocks: list[tuple[int, str, int]] = []
        self._numbers: dict[tuple, int] = {}
        self._stack = [_Element("", 0, unseen=False, in_link=False, in_advert=False)]
        self._open: Counter = Counter()
        self._texts: list[str] = []
        self._link_length = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._stack[-1].unseen:
            self.end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, set()) | {"p"}
            while (innermost := self.paths[self._stack[-1].path].tag) in tags_to_close:
                self.handle_endtag(innermost)
        if tag in _VOID_TAGS:
            self.handle_data(" " * (tag == "br"))
            return
        values = {name: value or "" for name, value in attrs}
        parent = self._stack[-1]
        hidden = "hidden" in values or _HIDDEN_STYLE.search(
            values.get("style", "").lower()
        )
        ignored = bool(parent.unseen or tag in _IGNORED_TAGS or hidden)
        path = (
            self._path(parent.path, tag, values)
            if tag in _BLOCK_TAGS and not ignored
            else parent.path
        )
        in_link = parent.in_link or (tag == "a" and "href" in values)
        # An inline advert ends with its block, even if its tag is never closed.
        advert = parent.in_advert or _ADVERT_NAME.search(
            _normalize_attribute_values(values, "class")
        )
        in_advert = bool(advert) and tag not in _BLOCK_TAGS
        self._stack.append(_Element(tag, path, ignored, in_link, in_advert))
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" and not self._stack[-1].unseen:
            self.end_block()
        while self._open[tag]:
            if self._stack[-1].path != self._stack[-2].path:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not (self._stack[-1].unseen or self._stack[-1].in_advert):
            self._texts.append(data)
            self._link_length += len(data.strip()) * self._stack[-1].in_link

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing, discarding any truncated tag or comment at the end of the input."""
        if not _TRUNCATED_MARKUP.match(self.rawdata):
            super().close()
        self.end_block()

    def end_block(self) -> None:
        """Flush the buffered text as one block."""
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append((self._stack[-1].path, text, self._link_length))
        self._texts, self._link_length = [], 0

    def _path(self, parent_id: int, tag: str, values: dict[str, str]) -> int:
        """Get or create a path id, keyed by parent, tag and class/role/id with digits removed."""
        # Ignore heading ids, which are generated from the heading text (e.g. "related-work").
        names = _normalize_attribute_values(
            values, "class", "role", *([] if tag in _HEADING_TAGS else ["id"])
        )
        key = (parent_id, tag, re.sub(r"\d+", "", names))
        if key not in self._numbers:
            parent = self.paths[parent_id]
            path_id = len(self.paths)
            header = tag == "header" or bool(_HEADER_NAME.search(names))
            # Following the HTML standard, treat a nested article as a comment on the outer one.
            comment = tag == "article" and parent.in_article
            boilerplate = (
                tag in _BOILERPLATE_TAGS
                or comment
                or (header and not parent.in_article)
            )
            suspect = tag == "form" or bool(_BOILERPLATE_NAME.search(names))
            region = (
                path_id
                if tag in _CONTAINER_TAGS and not parent.in_article
                else parent.region
            )
            in_article = parent.in_article or tag == "article"
            self.paths.append(
                _TagPath(parent_id, tag, region, boilerplate, suspect, in_article)
            )
            self._numbers[key] = path_id
        return self._numbers[key]
