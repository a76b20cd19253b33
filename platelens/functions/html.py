"""Per-page field extraction with the standard library's lenient ``html.parser``.

This is the small per-row helper behind the page jobs: one pass over one
page's HTML yields every field the jobs need, so each page is parsed once.
Pages are not well-formed XML, so no XML path expression is used.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from html.parser import HTMLParser

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
})


# Elements whose text a reader of the page doesn't see in it.
HIDDEN_ELEMENTS = frozenset({"script", "style", "title"})


@dataclass(frozen=True)
class PageSelectors:
    """Where the fields sit in a page: all parameters of the extraction."""

    grid_tag: str = "section"
    grid_id: str = "fixedGridSection"
    heading_tag: str = "h1"
    heading_class: str = "recipe-summary__h1"
    image_tag: str = "section"
    image_class: str = "ar_recipe_index"


@dataclass
class PageFields:
    title: str | None = None
    has_section: bool = False
    image: str | None = None
    has_grid: bool = False
    grid_links: list[str] = field(default_factory=list)
    links: list[str] = field(default_factory=list)
    page_text: str = ""                     # what the page shows, with a blank for each tag


def _classes(attrs: dict[str, str | None]) -> list[str]:
    return (attrs.get("class") or "").split()


class _FieldParser(HTMLParser):
    """Collects the fields of :class:`PageFields` in a single scan."""

    def __init__(self, sel: PageSelectors):
        super().__init__(convert_charrefs=True)
        self.sel = sel
        self.out = PageFields()
        self.open_counts: dict[str, int] = {}
        # grid section: depth of open grid-tag elements when the grid opened
        self.grid_state = "before"          # before -> inside -> done
        self.grid_depth = 0
        self.image_state = "before"
        self.image_depth = 0
        self.image_seen_img = False
        # heading: before -> first_child -> in_child -> done
        self.heading_state = "before"
        self.child_tag = ""
        self.child_depth = 0
        self.child_text: list[str] = []
        self.text: list[str] = []           # pieces of the heading's own first text
        self.hidden = ""                    # the open element whose text isn't shown
        self.shown: list[str] = []

    # -- helpers ---------------------------------------------------------
    def _depth(self, tag: str) -> int:
        return self.open_counts.get(tag, 0)

    def _finish_title(self, text: str | None) -> None:
        self.out.title = text if text else None
        self.heading_state = "done"

    def _end_text(self) -> None:
        if self.text:
            self._finish_title("".join(self.text))
            self.text = []

    # -- events ----------------------------------------------------------
    def handle_comment(self, data):
        self._end_text()

    def parse_marked_section(self, i, report=1):
        """Read ``<![...>`` as a comment, as browsers do."""
        end = self.rawdata.find(">", i + 3)
        if end < 0:
            return -1
        self.handle_comment(self.rawdata[i + 2:end])
        return end + 1

    def handle_starttag(self, tag, attrs_list):
        attrs = dict(attrs_list)
        self.shown.append(" ")
        if not self.hidden and tag in HIDDEN_ELEMENTS:
            self.hidden = tag
        self._start(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.open_counts[tag] = self._depth(tag) + 1
        else:
            self._void_end(tag)

    def handle_startendtag(self, tag, attrs_list):
        self.handle_starttag(tag, attrs_list)  # HTML ignores the slash

    def _void_end(self, tag):
        # a void (or self-closed) element that is the heading's first child has no text
        if self.heading_state == "in_child" and self.child_depth == 0 and self.child_tag == tag:
            self._finish_title("".join(self.child_text))

    def _start(self, tag, attrs):
        self._end_text()
        sel = self.sel
        if tag == "a" and "href" in attrs:
            href = attrs["href"] or ""
            self.out.links.append(href)
            if self.grid_state == "inside":
                self.out.grid_links.append(href)
        if tag == sel.grid_tag and self.grid_state == "before" and attrs.get("id") == sel.grid_id:
            self.out.has_grid = True
            self.grid_state = "inside"
            self.grid_depth = self._depth(tag)
        if tag == sel.image_tag and self.image_state == "before" and sel.image_class in _classes(attrs):
            self.out.has_section = True
            self.image_state = "inside"
            self.image_depth = self._depth(tag)
        if tag == "img" and self.image_state == "inside" and not self.image_seen_img:
            self.image_seen_img = True
            src = attrs.get("src")
            self.out.image = src if "src" in attrs and src is not None else None
        if self.heading_state == "first_child":
            self.heading_state = "in_child"
            self.child_tag = tag
            self.child_depth = 0
        elif self.heading_state == "in_child" and tag not in VOID_ELEMENTS:
            self.child_depth += 1 if tag == self.child_tag else 0
        if (tag == sel.heading_tag and self.heading_state == "before"
                and sel.heading_class in _classes(attrs)):
            self.heading_state = "first_child"

    def handle_endtag(self, tag):
        self._end_text()
        self.shown.append(" ")
        if tag == self.hidden:
            self.hidden = ""
        sel = self.sel
        if self.heading_state == "first_child" and tag == sel.heading_tag:
            self._finish_title(None)
        elif self.heading_state == "in_child" and tag == self.child_tag:
            if self.child_depth == 0:
                self._finish_title("".join(self.child_text))
            else:
                self.child_depth -= 1
        elif self.heading_state == "in_child" and tag == sel.heading_tag:
            # the heading closed while its first child was still open
            self._finish_title("".join(self.child_text))
        if self._depth(tag) > 0:
            self.open_counts[tag] -= 1
        if tag == sel.grid_tag and self.grid_state == "inside" and self._depth(tag) == self.grid_depth:
            self.grid_state = "done"
        if tag == sel.image_tag and self.image_state == "inside" and self._depth(tag) == self.image_depth:
            self.image_state = "done"

    def handle_data(self, data):
        if not self.hidden:
            self.shown.append(data)
        if self.heading_state == "first_child":
            self.text.append(data)
        elif self.heading_state == "in_child":
            self.child_text.append(data)

    def close_all(self) -> PageFields:
        self.close()
        self._end_text()
        if self.heading_state == "in_child":
            self._finish_title("".join(self.child_text))
        self.out.page_text = "".join(self.shown)
        return self.out


def extract_fields(html: str | None, sel: PageSelectors = PageSelectors()) -> PageFields:
    """All fields of one page."""
    parser = _FieldParser(sel)
    parser.feed(html or "")
    return parser.close_all()
