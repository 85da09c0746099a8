"""Subtree pruning and Markdown rendering of product HTML.

Nested elements (a ``div.menu`` holding other ``div``s) cannot be removed by a
regular expression, so this module walks the tags with the standard library's
``html.parser``. It runs inside ``mapInArrow`` on Arrow batches, one page at a time.
"""

from __future__ import annotations

from html import escape
from html.parser import HTMLParser

# Elements removed with everything inside them.
PRUNED_TAGS = {"script", "style", "nav", "footer", "img", "header", "aside", "iframe", "svg"}
# Class tokens and ids that mark navigation blocks to remove.
PRUNED_CLASSES = {"menu", "header"}
PRUNED_IDS = {"header"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCK_TAGS = {"p", "div", "section", "article", "main", "table", "ul", "ol", "dl", "dt", "dd", "blockquote",
              "body", "form", "figure", "figcaption", "tbody", "thead"}


def _pruned(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    if tag in PRUNED_TAGS:
        return True
    values = dict(attrs)
    classes = set((values.get("class") or "").split())
    return bool(classes & PRUNED_CLASSES) or (values.get("id") or "") in PRUNED_IDS


# What a head may hold; any other element starts the body.
HEAD_TAGS = {"title", "meta", "link", "style", "script", "noscript", "base", "template"}


class _Pruner(HTMLParser):
    """Collects body markup, skipping pruned subtrees; also renders Markdown."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.html: list[str] = []
        self.md: list[str] = []
        self.skip: list[str] = []  # open tags of the subtree being skipped
        self.in_head = False
        self.cells: list[str] | None = None
        self.cell: list[str] | None = None
        self.header_row = False
        self.rows_in_table = 0

    def _text_sink(self) -> list[str]:
        return self.cell if self.cell is not None else self.md

    def handle_starttag(self, tag, attrs):
        if tag == "head":
            self.in_head = True
        elif self.in_head and tag not in HEAD_TAGS:
            self.in_head = False  # </head> may be left out
        if self.in_head or tag in {"html", "body", "head"}:
            return
        if self.skip:
            if tag not in VOID_TAGS:
                self.skip.append(tag)
            return
        if _pruned(tag, attrs):
            if tag not in VOID_TAGS:
                self.skip.append(tag)
            return
        if tag in {"td", "th", "tr"}:
            self._end_cell()
        if tag == "tr":
            self._end_row()
        attr_text = "".join(f' {k}="{escape(v)}"' if v is not None else f" {k}" for k, v in attrs)
        self.html.append(f"<{tag}{attr_text}>")
        if tag in {"h1", "h2", "h3", "h4", "h5", "h6"}:
            self.md.append("\n" + "#" * int(tag[1]) + " ")
        elif tag == "li":
            self.md.append("\n- ")
        elif tag == "tr":
            self.cells = []
        elif tag in {"td", "th"}:
            self.cell = []
            self.header_row = self.header_row or tag == "th"
        elif tag == "br" or tag in BLOCK_TAGS:
            self._text_sink().append("\n" if self.cell is None else " ")
        else:
            self._text_sink().append(" ")
        if tag == "table":
            self.rows_in_table = 0

    def _end_cell(self) -> None:
        """Close an open cell, whose end tag may be left out."""
        if self.cell is not None and self.cells is not None:
            self.cells.append(" ".join("".join(self.cell).split()))
            self.cell = None

    def _end_row(self) -> None:
        if self.cells is not None:
            self.md.append("\n| " + " | ".join(self.cells) + " |")
            if self.rows_in_table == 0:
                self.md.append("\n|" + "---|" * len(self.cells))
            self.rows_in_table += 1
            self.cells = None

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag == "head":
            self.in_head = False
        if self.in_head or tag in {"html", "body", "head"}:
            return
        if self.skip:
            if tag in self.skip:
                while self.skip and self.skip.pop() != tag:
                    pass
            return
        if tag in VOID_TAGS:
            return
        self.html.append(f"</{tag}>")
        if tag in {"td", "th", "tr", "tbody", "thead", "table"}:
            self._end_cell()
        if tag in {"tr", "tbody", "thead", "table"}:
            self._end_row()
        if tag in {"h1", "h2", "h3", "h4", "h5", "h6", "li", "p", "div", "table", "ul", "ol"}:
            self.md.append("\n")

    def handle_data(self, data):
        if self.skip or self.in_head:
            return
        self.html.append(data.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;"))
        self._text_sink().append(data)


def prune_and_render(html: str | None) -> tuple[str | None, str | None]:
    """(pruned body HTML, Markdown) of one page; NULL in, NULL out."""
    if html is None:
        return None, None
    parser = _Pruner()
    parser.feed(html)
    parser.close()
    return "".join(parser.html).strip(), "".join(parser.md)
