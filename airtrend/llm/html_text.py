"""Visible text of web pages, laid out as a reader would see it.

Tags build a tree of open elements, with the closing tags that HTML lets authors
leave out. Blocks stand on lines of their own, list items have their marks, table
cells stand in aligned columns. Elements that a browser would not show are dropped
with all they hold. Text is written once, with signs for edges and items, and laid
out at the end, so that deeply nested pages take no longer than flat ones.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from itertools import accumulate
from textwrap import wrap

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrend.sources.tables import read_table

#: Formulas are shown, but not the source text and the blanks that they carry along.
HIDDEN = set("head title script style template noscript svg iframe object canvas audio video datalist annotation annotation-xml mphantom".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is plain text up to their own closing tag.
RAW = set("script style textarea title iframe noscript xmp".split())
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr fieldset".split())
BLOCKS = PARAGRAPHS | set("address article aside body center dd details dialog div dt figcaption footer form header html legend li main nav section summary tr caption option optgroup".split())
#: An opening tag closes these open elements, searched no further out than the fences.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}), "option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    "body": ({"head"}, set()),
}
IMPLIED |= {tag: IMPLIED["thead"] for tag in ("tbody", "tfoot")}
#: A closing tag without its element open inside the nearest of these is ignored.
FENCES = {"table", "td", "th"}
#: Closing tags that also end what is open inside a cell.
TABLE_TAGS = {"table", "tr", "tbody", "thead", "tfoot"}
#: Opening tags that mean nothing outside a table; what follows them is text like any other.
TABLE_PARTS = {"caption", "tbody", "thead", "tfoot", "tr", "td", "th"}
#: Columns that a line is indented by at most. Browsers nest no more than 512 elements, so no page is shown with more.
WIDEST_INDENT = 1024
#: Characters of a table cell in one line, if other columns follow.
CELL_WIDTH = 80

#: One attribute: its name and its value. A quote opens a value only right after the equals sign; elsewhere it is an ordinary character.
ATTRIBUTE = r"""([^ \t\n\r\f/>][^ \t\n\r\f/>=]*+)(?:[ \t\n\r\f]*+=[ \t\n\r\f]*+("[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^ \t\n\r\f>"'][^ \t\n\r\f>]*+)?+)?+"""
ATTRIBUTES = re.compile(ATTRIBUTE)
#: A comment, a declaration, or a tag. What is left open reaches to the end of the page, as in a browser.
TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^ \t\n\r\f/>]*+)((?:[ \t\n\r\f/]++|{ATTRIBUTE})*+)(?:>|\Z)", re.DOTALL)
#: Only tags with one of these words can hide their element or show it again.
MAY_HIDE = re.compile("hidden|style", re.IGNORECASE)
SPAN = re.compile("colspan|rowspan", re.IGNORECASE)
COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
SPACE = re.compile(r"[ \t\n\r\f]+")
#: Signs for the edge of a block and of a paragraph; neither can stand in a page's text.
EDGE, GAP = "\x1e", "\x1d"
#: Signs before the mark of a list item and after its content. Valid text has no surrogates.
ITEM, LEFT = "\ud800", "\ud801"
SIGNS = re.compile(f"([{EDGE}{GAP}{ITEM}{LEFT}][ {EDGE}{GAP}{ITEM}{LEFT}]*)")
MARK = re.compile(r"- |\d+\. ")


#: Text of a table cell, and how many columns and rows it takes up.
Cell = tuple[str, int, int]


def visibility(attributes: str) -> tuple[bool, str | None]:
    """Whether a tag's attributes take its element off the page, and the ``visibility`` they give it.

    Of attributes with the same name the first counts, of style properties the last.
    """
    if not MAY_HIDE.search(attributes):
        return False, None
    values: dict[str, str] = {}
    for name, value in ATTRIBUTES.findall(attributes):
        values.setdefault(name.lower(), value[1:].removesuffix(value[0]) if value[:1] in ("'", '"') else value)
    style = {}
    for declaration in COMMENT.sub("", unescape(values.get("style", "")).lower()).split(";"):
        name, _, value = declaration.partition(":")
        style[name.strip()] = value.partition("!")[0].strip()
    return style.get("display", "none" if "hidden" in values else "") == "none", style.get("visibility")


def spans(attributes: str) -> tuple[int, int]:
    """Columns and rows that a table cell takes up, within the limits that browsers set."""
    if not SPAN.search(attributes):
        return 1, 1
    values: dict[str, str] = {}
    for name, value in ATTRIBUTES.findall(attributes):
        values.setdefault(name.lower(), value.strip("\"' "))
    found = (re.match(r"[0-9]{1,9}", values.get(name, "")) for name in ("colspan", "rowspan"))
    across, down = (int(number[0]) if number else 1 for number in found)
    return min(max(across, 1), 1000), min(down, 65534) or 65534  # zero rows: down to the end


class Element:
    __slots__ = ("tag", "hidden", "blank", "parts", "rows", "items", "span")

    def __init__(self, tag: str, hidden: bool, blank: bool, parts: list):
        self.tag = tag
        self.hidden = hidden              # with all it holds
        self.blank = blank                # keeps its place, and elements in it can be visible again
        self.parts = parts                # shared with the parent, but for cells
        self.rows: list[list[tuple]] = []  # of a table or its row: the parts and the span of each cell
        self.items = 0                    # of a list
        self.span = (1, 1)                # of a cell


def laid_out(text: str) -> str:
    """Put signs into effect: a line break at block edges, an empty line at paragraph edges, and items indented.

    Within items, paragraphs have no empty lines between them.
    """
    out: list[str] = []
    indents, gap, item = [0], False, False
    fresh = True  # the line holds nothing but marks so far
    for at, piece in enumerate(SIGNS.split(re.sub("  +", " ", text))):
        if at % 2:
            for sign in piece:
                if sign == LEFT:
                    indents.pop()
                    fresh = False
                elif sign == GAP and len(indents) == 1:
                    gap = True
            item = piece[-1] == ITEM
        elif piece not in ("", " "):
            if not fresh:
                out[-1] = out[-1].rstrip(" ")
                out.append(("\n\n" if gap else "\n") + " " * min(indents[-1], WIDEST_INDENT))
            mark = MARK.match(piece)[0] if item else ""
            if item:
                indents.append(indents[-1] + len(mark))
            fresh, gap = len(piece) == len(mark), False
            out.append(piece)
    return "".join(out).strip("\n ").replace("\xa0", " ")


def in_one_line(parts: list) -> str:
    """Text of a table cell, with that of cells within it."""
    texts, waiting = [], [iter(parts)]
    while waiting:
        for part in waiting[-1]:
            if isinstance(part, list):
                waiting.append(iter(part))
                break
            texts.append(part)
        else:
            waiting.pop()
    return re.sub("  +", " ", SIGNS.sub(" ", "".join(texts)).strip(" ").replace("\xa0", " "))


def grid(rows: list[list[Cell]]) -> list[dict[int, str]]:
    """Texts of each row by column; cells keep clear of those that reach into their row from above."""
    placed: list[dict[int, str]] = []
    covered: dict[int, int] = {}  # columns, and the row in which they are free again
    for at, row in enumerate(rows):
        own, column = {}, 0
        for text, across, down in row:
            while covered.get(column, 0) > at:
                column += 1
            own[column] = text
            if down > 1:
                covered |= dict.fromkeys(range(column, column + across), at + down)
            column += across
        placed.append(own)
    return placed


def aligned(rows: list[list[Cell]]) -> str:
    """Table rows as lines, each column as wide as its widest cell.

    Only columns in which a cell begins take up space. A text longer than
    ``CELL_WIDTH`` goes on in further lines if there are columns after it. Rows in which
    blanks would far outweigh the text are not aligned.
    """
    placed = grid(rows)
    columns = sorted({column for row in placed for column in row})
    last = columns[-1] if columns else 0
    cells = [{c: wrap(t, CELL_WIDTH, break_long_words=False, break_on_hyphens=False) if len(t) > CELL_WIDTH and c != last else [t] for c, t in row.items()} for row in placed]
    widths = dict.fromkeys(columns, 0)
    for row in cells:
        for column, lines in row.items():
            widths[column] = max(widths[column], min(CELL_WIDTH, max(map(len, lines))))
    before = dict(zip(columns, accumulate((widths[c] + 2 for c in columns), initial=0)))
    blanks = sum(before[max(row)] * max(map(len, row.values())) for row in cells if row)
    if blanks > 1000 + 20 * sum(len(t) + 2 for row in placed for t in row.values()):
        return "\n".join("  ".join(row.values()) for row in placed)
    out = []
    for row in cells:
        for nth in range(max(map(len, row.values()), default=1)):
            line = ""
            for column, lines in row.items():
                if nth < len(lines) and lines[nth]:
                    line = line.ljust(before[column]) if len(line) <= before[column] else line + "  "
                    line += lines[nth]
            out.append(line)
    return "\n".join(out)


class Page:
    """The open elements of a page and the text they hold so far."""

    def __init__(self):
        self.open = [Element("", False, False, [])]
        #: Where elements of each tag are open, the innermost last.
        self.places: defaultdict[str, list[int]] = defaultdict(list)

    def nearest(self, tags: Iterable[str]) -> int:
        """Place of the innermost open element with one of the tags; 0, the page itself, if there is none."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def start(self, tag: str, attributes: str) -> None:
        if tag in TABLE_PARTS and not self.places["table"]:
            return
        closes, fences = IMPLIED.get(tag, (None, None))
        if closes is None and tag in BLOCKS:
            closes, fences = {"p"}, FENCES | {"li", "div", "section", "article"}
        if closes:
            fence = self.nearest(fences)
            while (at := self.nearest(closes)) > fence:
                self.close_to(at)
        top = self.open[-1]
        if tag in VOID:
            # The alternative text of an image is not shown.
            if tag in ("br", "hr") and not top.hidden:
                top.parts.append(EDGE if tag == "br" else GAP)
            return
        gone, visible = visibility(attributes)
        blank = {"hidden": True, "collapse": True, "visible": False}.get(visible, top.blank)
        own = Element(tag, top.hidden or tag in HIDDEN or gone, blank, [] if tag in ("td", "th") else top.parts)
        if tag in ("td", "th"):
            own.span = spans(attributes)
        if tag == "li" and not own.hidden:
            around = self.open[self.nearest(("ul", "ol"))]
            around.items += 1
            own.parts += [EDGE] if blank else [EDGE, ITEM, f"{around.items}. " if around.tag == "ol" else "- "]
        elif not own.hidden:
            self.edge(own)
        self.places[tag].append(len(self.open))
        self.open.append(own)

    def edge(self, own: Element) -> None:
        if own.tag in BLOCKS and own.tag != "tr":
            own.parts.append(GAP if own.tag in PARAGRAPHS else EDGE)

    def end(self, tag: str) -> None:
        at = self.nearest((tag,))
        if at and (tag in TABLE_TAGS or at >= self.nearest(FENCES)):
            self.close_to(at)

    def text(self, text: str) -> None:
        top = self.open[-1]
        if text and not top.hidden and not top.blank:
            text = unescape(text).replace(EDGE, " ").replace(GAP, " ")
            if self.places["pre"] or top.tag == "textarea":
                top.parts.append(text.replace("\n", EDGE).replace(" ", "\xa0"))
            else:
                top.parts.append(SPACE.sub(" ", text))

    def close_to(self, at: int) -> None:
        while len(self.open) > at:
            own = self.open.pop()
            self.places[own.tag].pop()
            if own.hidden:
                continue
            if own.tag in ("td", "th"):
                row = self.open[self.nearest(("tr", "table"))]
                if not row.rows or row.tag == "table":
                    row.rows.append([])
                row.rows[-1].append((own.parts, *own.span))
            elif own.tag == "tr":
                self.open[self.nearest(("table",))].rows += own.rows
            elif own.tag == "table":
                if self.nearest(("td", "th")):
                    # The cell around it is a single line, in which columns cannot be aligned.
                    for row in own.rows:
                        for cell, *_ in row:
                            own.parts += [EDGE, cell]
                else:
                    rows = aligned([[(in_one_line(cell), *span) for cell, *span in row] for row in own.rows])
                    own.parts += [EDGE, rows.replace("\n", EDGE).replace("  ", "\xa0\xa0")]
                self.edge(own)
            elif own.tag == "li":
                own.parts += [EDGE] if own.blank else [LEFT, EDGE]
            else:
                self.edge(own)


def visible_text(html: str | None) -> str:
    """All text that a page shows; empty for a null or empty page."""
    html, page, at = html or "", Page(), 0
    while found := TOKEN.search(html, at):
        page.text(html[at:found.start()])
        at = found.end()
        closing, tag, attributes = found.group(1, 2, 3)
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            page.end(tag)
            continue
        page.start(tag, attributes)
        if tag in RAW:
            stop = re.compile(f"</{tag}", re.IGNORECASE).search(html, at)
            end = stop.start() if stop else len(html)
            page.text(html[at:end])
            at = end
    page.text(html[at:])
    page.close_to(1)
    return laid_out("".join(page.open[0].parts))


def rendered(html: Column) -> Column:
    """Visible text of each page."""
    @F.arrow_udf("string")
    def render(pages: pa.Array) -> pa.Array:
        return pa.array([visible_text(page.as_py()) for page in pages], pa.string())

    return render(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every page and its length in characters."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", rendered(F.col("html")).alias("text"))
    return pages.select("page_id", "text", F.length("text").alias("n_chars"))
