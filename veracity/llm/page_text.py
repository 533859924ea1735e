"""Renders web pages as the text that a reader sees.

Elements open and close by the usual implied-tag rules, and hidden ones are left out with all they
hold. Blocks stand on lines of their own, paragraphs have an empty line between them, list items
carry their bullet or number, and table cells line up in columns.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veracity.llm.arrow_text import text_slices

#: Elements whose content is never shown.
UNSEEN = frozenset("head script style template noscript title datalist object iframe canvas audio video".split())
#: Descriptions inside drawings and formulas, which are not shown there.
UNSEEN_IN_FIGURES = frozenset("desc metadata annotation annotation-xml".split())
#: Elements that may stand in a head. Any other one, or text, ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements on lines of their own; those of SPACED also have an empty line around them.
BLOCKS = frozenset("address article aside blockquote body center details dd div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary "
                   "table tr ul caption option optgroup textarea text".split())
SPACED = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
#: An element and what its start tag closes, as far as the element that bounds the search.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}), "tbody": ({"thead", "tbody", "tr"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tr"}, {"table"}), "body": ({"head"}, {"html"}),
    "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    "textarea": (set(), set()), "text": (set(), set()),
}
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")
#: A column is as wide as its widest cell of at most so many characters.
CELL_WIDTH = 40


class _Text:
    """Text that grows by words and line breaks."""

    def __init__(self):
        self.parts: list[str] = []
        self.breaks, self.space = 0, False

    def line(self, breaks: int) -> None:
        """At least so many line breaks come before the next text."""
        if self.parts:
            self.breaks = max(self.breaks, breaks)

    def write(self, text: str, keep_space: bool = False) -> None:
        if not keep_space:
            text = SPACE.sub(" ", text)
            self.space |= text[:1] == " "
            ends, text = text[-1:] == " ", text.strip(" ")
        if not text:
            return
        if self.breaks:
            self.parts.append("\n" * self.breaks)
        elif self.space and self.parts:
            self.parts.append(" ")
        self.parts.append(text)
        self.breaks, self.space = 0, not keep_space and ends

    def __str__(self) -> str:
        return "".join(self.parts)


#: Browsers read no cell as wider than this many columns.
MAX_SPAN = 1000


class PageRenderer(HTMLParser):
    """Builds the open elements of a page and writes its visible text as they close."""

    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")  # tags in these are plain text

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.n_open: Counter[str] = Counter()  # spares a search through very many open elements
        self.spans: list[int] = []  # columns of each open cell
        self.hidden = 0  # number of open elements down to the first hidden one
        self.texts = [_Text()]
        self.tables: list[list[list[str]]] = []
        self.lists: list[int] = []

    def _end_head(self) -> None:
        if self.open and self.open[-1] == "head":
            self._close(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        closes, bound = CLOSES.get(tag, ({"p"}, {"td", "th", "table", "li"}) if tag in BLOCKS else (set(), set()))
        for at in range(len(self.open) - 1, -1, -1) if any(self.n_open[t] for t in closes) else ():
            if self.open[at] in bound:
                break
            if self.open[at] in closes:
                self._close(at)
        attributes = dict(attrs)
        if tag in VOID:
            if not self.hidden and tag in ("br", "hr"):
                text = self.texts[-1]
                text.breaks += tag == "br" and bool(text.parts)
                text.line(1)
            if (not self.hidden and tag == "input" and "hidden" not in attributes
                    and (attributes.get("type") or "").lower() in ("submit", "reset", "button")
                    and not HIDDEN_STYLE.search(attributes.get("style") or "")):
                self.texts[-1].write(attributes.get("value") or "")
            return
        self.open.append(tag)
        self.n_open[tag] += 1
        if self.hidden:
            return
        if (tag in UNSEEN or tag in UNSEEN_IN_FIGURES and (self.n_open["svg"] or self.n_open["math"])
                or "hidden" in attributes or HIDDEN_STYLE.search(attributes.get("style") or "")):
            self.hidden = len(self.open)
            return
        if tag in BLOCKS:
            self.texts[-1].line(2 if tag in SPACED and not (tag in ("ul", "ol") and self.lists) else 1)
        if tag in ("ul", "ol"):
            self.lists.append(_number(attributes.get("start"), 1) - 1 if tag == "ol" else -1)
        elif tag == "li":
            number = self.lists[-1] if self.lists else -1
            if number >= 0:
                self.lists[-1] = number = _number(attributes.get("value"), number + 1)
            indent = "  " * max(len(self.lists) - 1, 0)
            self.texts[-1].write(indent + (f"{number}." if number > 0 else "-"), keep_space=True)
            self.texts[-1].space = True
        elif tag == "table":
            self.tables.append([])
            self.texts.append(_Text())
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])
        elif tag in ("td", "th") and self.tables:
            self.texts.append(_Text())
            self.spans.append(min(_number(attributes.get("colspan"), 1), MAX_SPAN))

    def handle_endtag(self, tag: str) -> None:
        if not self.n_open[tag]:
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at] == tag:
                self._close(at)
                return
            if self.open[at] in ("td", "th", "table") and tag not in ("table", "tr", "tbody", "thead", "tfoot"):
                return

    def handle_data(self, data: str) -> None:
        if self.hidden and data.strip():
            self._end_head()
        if not self.hidden:
            if self.cdata_elem == "textarea":
                data = unescape(data)
            self.texts[-1].write(data, keep_space=bool(self.n_open["pre"] or self.n_open["textarea"]))

    def _close(self, at: int) -> None:
        """Closes the element at this depth and all inside it."""
        while len(self.open) > at:
            tag = self.open.pop()
            self.n_open[tag] -= 1
            if self.hidden:
                self.hidden = 0 if len(self.open) < self.hidden else self.hidden
                continue
            if tag in ("td", "th") and self.tables:
                cell = str(self.texts.pop())
                rows = self.tables[-1]
                (rows[-1] if rows else rows.append([]) or rows[-1]).extend([cell] + [""] * (self.spans.pop() - 1))
            elif tag == "table" and self.tables:
                caption, rows = str(self.texts.pop()), _align(self.tables.pop())
                for part in (caption, rows):
                    self.texts[-1].line(1)
                    self.texts[-1].write(part, keep_space=True)
            elif tag in ("ul", "ol") and self.lists:
                self.lists.pop()
            if tag in BLOCKS:
                self.texts[-1].line(2 if tag in SPACED and not (tag in ("ul", "ol") and self.lists) else 1)

    def finish(self) -> str:
        self.close()
        if self.cdata_elem == "textarea" and self.rawdata:  # it has no end tag
            self.handle_data(self.rawdata)
        self._close(0)
        return str(self.texts[0])


def _number(written: str | None, default: int) -> int:
    """A positive number from an attribute, or the default."""
    written = (written or "").strip()
    return int(written) if re.fullmatch("0*[1-9][0-9]{0,8}", written) else default


def _align(rows: list[list[str]]) -> str:
    """Rows of cells with the columns lined up. A cell of several lines keeps them."""
    split = [[cell.split("\n") for cell in row] for row in rows if any(row)]
    widths = [0] * max(map(len, split), default=0)
    for row in split:
        for i, cell in enumerate(row):
            widths[i] = max(widths[i], *(len(line) for line in cell if len(line) <= CELL_WIDTH), 0)
    lines = []
    for row in split:
        for n in range(max(map(len, row))):
            lines.append("  ".join((cell[n] if n < len(cell) else "").ljust(widths[i])
                                   for i, cell in enumerate(row)).rstrip())
    return "\n".join(lines)


def render_page(html: str) -> str:
    """The visible text of one page."""
    page = PageRenderer()
    page.feed(html)
    return page.finish()


def page_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Rows (page_id, text). Null and empty pages, and those that hide everything, have empty text."""
    def render(batches):
        for rows, data, offsets in text_slices(batches, "html"):
            whole = data.tobytes()
            texts = [render_page(whole[a:b].decode()) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(texts, pa.string())], ["page_id", "text"])

    return pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(html_col).alias("html")).mapInArrow(
        render, "page_id long, text string")
