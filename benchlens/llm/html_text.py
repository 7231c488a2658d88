"""Visible text of web pages, laid out as a reader sees it.

Tags open and close boxes on a stack, with the end tags that HTML lets authors
leave out. A box is rendered when it closes and handed to the box around it:
paragraphs keep a blank line between them, list items get their marks, and the
cells of a table line up. Boxes that browsers do not show give no text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from benchlens.sources.tables import read_table

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*+)>|<(?=/?[a-zA-Z])[^<]*\Z""", re.DOTALL)
#: Markup that the end of the page cuts off.
CUT_MARKUP = re.compile(r"<[!?].*|<(?=/?[a-zA-Z])[^<]*\Z", re.DOTALL)
BLANKS = re.compile(r"[ \t\n\r\f]+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
#: Name and value of an attribute.
ATTRIBUTE = re.compile(r"""([^\s=/"'][^\s=/]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'][^\s]*))?|["'][^"']*["']?""")

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements whose content is text up to their own end tag.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
UNSEEN = {"head", "script", "style", "title", "template", "noscript", "iframe", "noembed", "noframes", "datalist", "object", "audio", "video", "canvas"}
#: Blocks that stand alone, with a blank line around them; other blocks only start a new line.
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure", "hr"}
BLOCK = SPACED | {
    "html", "body", "div", "article", "section", "nav", "header", "footer", "main", "aside", "address", "form", "fieldset",
    "details", "summary", "figcaption", "li", "dt", "dd", "tr", "td", "th", "thead", "tbody", "tfoot", "caption", "center", "option",
}
#: An opening tag ends these open elements, looking no further out than the given boundary.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "tr": ({"tr", "caption"}, {"table"}),
    **{tag: ({"thead", "tbody", "tfoot", "caption"}, {"table"}) for tag in ("thead", "tbody", "tfoot")},
}
#: A paragraph inside these does not end with a block outside them.
PARAGRAPH_SCOPE = {"td", "th", "table", "caption", "button", "object", "li"}


def hides(attributes: str) -> bool:
    """Whether an element has the attribute ``hidden`` or a style that hides it; words in other values don't count."""
    for name, value in ATTRIBUTE.findall(attributes):
        if name.lower() == "hidden" or name.lower() == "style" and HIDDEN_STYLE.search(html.unescape(value)):
            return True
    return False


class Box:
    """An open element: pieces of inline text (str), finished blocks (see ``render``) and, for tables, rows of cells."""

    def __init__(self, tag: str, seen: bool, verbatim: bool):
        self.tag, self.seen, self.verbatim = tag, seen, verbatim
        self.parts: list = []
        self.rows: list[list[str]] = []
        self.items = 0

    def render(self) -> tuple[str, bool, bool]:
        """Text of the box, and whether its first and last block keep a blank line before and after them."""
        out, inline, above, below = [], [], False, False

        def add(text: str, before: bool, after: bool) -> None:
            nonlocal above, below
            if text:
                if out:
                    out.append("\n\n" if before or below else "\n")
                else:
                    above = before
                out.append(text)
                below = after

        for part in [*self.parts, ("", False, False)]:
            if isinstance(part, str):
                inline.append(part)
                continue
            joined = "".join(inline)
            if not self.verbatim:
                joined = re.sub(r" *\n *", "\n", re.sub(r" {2,}", " ", joined)).strip(" \n")
            add(joined.strip("\n"), False, False)
            inline = []
            add(*part)
        return "".join(out), above, below

    def text(self) -> str:
        return self.render()[0]


def align(rows: list[list[str]]) -> str:
    """Cells of each column padded to its widest line; a cell with several lines keeps them under each other."""
    cells = [[cell.split("\n") for cell in row] for row in rows]
    widths = [max((len(line) for row in cells if len(row) > i for line in row[i]), default=0) for i in range(max(map(len, cells), default=0))]
    lines = []
    for row in cells:
        for n in range(max(map(len, row), default=0)):
            lines.append("  ".join((cell[n] if n < len(cell) else "").ljust(width) for cell, width in zip(row, widths)).rstrip())
    return "\n".join(lines)


class PageReader:
    """Builds and renders the boxes of one page."""

    def __init__(self):
        self.open = [Box("", True, False)]
        self.depth = Counter()

    def close(self) -> None:
        """Render the innermost box into the one around it."""
        box = self.open.pop()
        self.depth[box.tag] -= 1
        outer = self.open[-1]
        if not box.seen:
            return
        if box.tag in ("td", "th"):
            row = next((b for b in reversed(self.open) if b.tag in ("tr", "table")), None)
            if row is None:
                outer.parts += box.parts
            else:
                if not row.rows or row.tag == "table":
                    row.rows.append([])
                row.rows[-1].append(box.text())
        elif box.tag in ("tr", "thead", "tbody", "tfoot"):
            table = next((b for b in reversed(self.open) if b.tag == "table"), None)
            if table is None:
                outer.parts.append((align(box.rows) or box.text(), False, False))
            else:
                table.rows += box.rows
                table.parts += [p for p in box.parts if not isinstance(p, str) or p.strip()]
        elif box.tag == "table":
            # Text that stands between cells is shown before the table.
            outer.parts.append(("\n".join(filter(None, [box.text(), align(box.rows)])), True, True))
        elif box.tag == "li":
            holder = next((b for b in reversed(self.open) if b.tag in ("ul", "ol")), None)
            mark = "- "
            if holder is not None:
                holder.items += 1
                mark = f"{holder.items}. " if holder.tag == "ol" else mark
            text = box.text()
            outer.parts.append((mark + text.replace("\n", "\n" + " " * len(mark)) if text else "", False, False))
        elif box.tag in BLOCK:
            nested = box.tag in ("ul", "ol") and self.depth["li"] > 0
            text, above, below = box.render()
            spaced = box.tag in SPACED
            outer.parts.append((text, (above or spaced) and not nested, (below or spaced) and not nested))
        else:
            outer.parts += box.parts

    def close_nearest(self, tags: set[str], boundary: set[str]) -> None:
        """Close boxes up to the innermost one in ``tags``, unless ``boundary`` comes first."""
        if not any(self.depth[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                while len(self.open) > depth:
                    self.close()
                return
            if self.open[depth].tag in boundary:
                return

    def start(self, tag: str, attributes: str) -> None:
        if self.open[-1].tag == "head" and tag not in {"meta", "link", "base", "title", "style", "script", "noscript", "template"}:
            self.close()
        if tag in BLOCK:
            self.close_nearest({"p"}, PARAGRAPH_SCOPE)
        if tag in ENDS:
            self.close_nearest(*ENDS[tag])
        outer = self.open[-1]
        if tag == "br":
            outer.parts.append("\n")
        elif tag == "hr":
            outer.parts.append(("", True, True))
        if tag in VOID:
            return
        unseen = tag in UNSEEN or bool(attributes) and hides(attributes)
        self.depth[tag] += 1
        self.open.append(Box(tag, outer.seen and not unseen, outer.verbatim or tag in ("pre", "textarea")))

    def add(self, text: str) -> None:
        box = self.open[-1]
        if text and box.seen:
            text = html.unescape(text) if box.verbatim else html.unescape(BLANKS.sub(" ", text))
            box.parts.append(text.replace("\r\n", "\n").replace("\xa0", " ") if box.verbatim else text.replace("\n", " "))

    def read(self, page: str) -> str:
        at, last = 0, page.rfind(">") + 1
        # Behind the last ">" no tag can end, so open quotes there are not followed to the end again and again.
        while at < last and (found := MARKUP.search(page, at, last)):
            self.add(page[at: found.start()])
            at, tag = found.end(), (found[2] or "").lower()
            if found[0].startswith("<!--") and not found[0].endswith("-->"):
                at = len(page)
            if found[1]:
                self.close_nearest({tag}, set() if tag in ("table", "body", "html") else {"table"} if tag in ("li", "p", "div") else set())
            elif tag:
                self.start(tag, found[3])
                if tag in RAW:
                    end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(page, at)
                    self.add(page[at: end.start() if end else len(page)])
                    self.close()
                    at = end.end() if end else len(page)
        cut = CUT_MARKUP.search(page, at)
        self.add(page[at: cut.start() if cut else len(page)])
        while len(self.open) > 1:
            self.close()
        return self.open[0].text().replace("\xa0", " ")


def extract_text(pages: DataFrame, markup: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with ``text`` instead of ``markup``: all visible text of each page.

    Null and empty pages give an empty text; broken or cut markup is read as far
    as it goes. Other columns and repeated rows stay, but for another column
    with the name ``text``, which is replaced.
    """
    if text != markup:
        pages = pages.drop(text)
    place = pages.columns.index(markup)
    fields = [T.StructField(text, T.StringType()) if i == place else f for i, f in enumerate(pages.schema.fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([PageReader().read(page.as_py() or "") for page in batch.column(place)], pa.string())
            columns = [texts if i == place else column for i, column in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

    return pages.mapInArrow(run, T.StructType(fields))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page."""
    return extract_text(read_table(spark, folder, "pages"))
