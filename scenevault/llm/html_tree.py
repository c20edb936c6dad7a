"""Browser-style HTML parser that builds an element tree and infers omitted tags.

The `html`, `head` and `body` tags are implicit: the root represents the body, and head-only
elements are hidden wherever they appear. Parsing never fails and runs in linear time.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the parsing and rendering chapters of the HTML standard.
VOID = _tag_set("area base br col embed hr img input link meta param source track wbr")
RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tag_set("dir menu ol ul")
CELL_TAGS = _tag_set("td th")
ROW_GROUP_TAGS = _tag_set("tbody tfoot thead")
TABLE_CONTAINER_TAGS = ROW_GROUP_TAGS | _tag_set("table tr")
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | _tag_set("caption tr")
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS) | _tag_set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption"
    " figure footer form header hgroup hr li listing main nav p pre search section summary table"
    " xmp"
)
SCOPE_TAGS = CELL_TAGS | _tag_set("button caption object table template")
STRUCTURAL_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | SCOPE_TAGS

# A start tag closes an open element in the first set, unless one in the second was opened later.
IMPLIED_END_TAGS = {
    "li": (_tag_set("li"), LIST_TAGS | SCOPE_TAGS),
    "dd": (_tag_set("dd dt"), _tag_set("dl") | SCOPE_TAGS),
    "dt": (_tag_set("dd dt"), _tag_set("dl") | SCOPE_TAGS),
    "option": (_tag_set("option"), _tag_set("select")),
    "optgroup": (_tag_set("optgroup"), _tag_set("select")),
    "rp": (_tag_set("rp rt"), _tag_set("ruby")),
    "rt": (_tag_set("rp rt"), _tag_set("ruby")),
    "table": (_tag_set("table"), CELL_TAGS | _tag_set("caption template")),
}

MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)?+ )*+) (>?)
           | !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | [!?/] [^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.ASCII | re.I) for tag in RAW_TEXT_TAGS
}
SCREEN_MEDIA = re.compile(
    r"(?:\A|,)\s*+(?:(?:only\s++)?(?:all|screen)\s*+)?(?:,|\Z)", re.I
)
OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Element(NamedTuple):
    tag: str
    attributes: dict[str, str]
    children: list


class Page(NamedTuple):
    body: Element
    title: str | None
    style_sheets: list[str]


def parse(html: str) -> Page:
    html = html.removeprefix("\N{BYTE ORDER MARK}").replace("\0", "")
    builder = _TreeBuilder()
    title = None
    style_sheets = []
    position = 0
    while match := MARKUP.search(html, position):
        if match.start() > position:
            builder.text(decoded(html[position : match.start()]))
        position = match.end()
        slash, name, attributes, closing_bracket = match.groups()
        if not closing_bracket:
            continue
        tag = name.lower()
        if slash:
            builder.end(tag)
            continue
        builder.start(tag, _parse_attributes(attributes) if attributes else {})
        if attributes.endswith("/") and builder.innermost(("svg", "math")):
            builder.end(tag)
        elif tag in RAW_TEXT_TAGS:
            content = html[
                position : RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            ]
            position += len(content)
            if tag == "style":
                targets_screen = SCREEN_MEDIA.search(
                    _parse_attributes(attributes).get("media", "")
                )
                if targets_screen and not builder.innermost(("template",)):
                    style_sheets.append(content)
            elif (
                tag == "title"
                and title is None
                and not builder.innermost(("svg", "template"))
            ):
                title = " ".join(decoded(content).split())
            else:
                builder.text(decoded(content) if tag == "textarea" else content)
    builder.text(decoded(html[position:]))
    return Page(builder.open[0], title, style_sheets)


class _TreeBuilder:
    """Tree builder that indexes the stack of open elements by tag to avoid linear scans."""

    def __init__(self) -> None:
        self.open = [Element("body", {}, [])]
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.structural_depths = [0]

    def innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching `tags`, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self.depths.get(tag))], default=0
        )

    def text(self, text: str) -> None:
        if self.open[-1].tag not in TABLE_CONTAINER_TAGS or text.strip():
            self._attach(text)

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in ("html", "head", "body", "colgroup"):
            return
        if tag in TABLE_PART_TAGS:
            if self.innermost(("table",)) <= self.innermost(("template",)):
                return
            self._enter_parent_of(tag)
        if tag in IMPLIED_END_TAGS:
            self._close(*IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(("p",), SCOPE_TAGS)
        if tag == "a" or (tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS):
            self.end(tag)
        element = Element(tag, attributes, [])
        self._attach(element)
        if tag not in VOID:
            self.depths[tag].append(len(self.open))
            if tag in STRUCTURAL_TAGS:
                self.structural_depths.append(len(self.open))
            self.open.append(element)

    def end(self, tag: str) -> None:
        if tag == self.open[-1].tag:
            self._close_from(len(self.open) - 1)
        elif tag == "table" or tag in TABLE_PART_TAGS:
            self._close((tag,), ("table", "template"))
        elif tag == "template":
            self._close((tag,), ())
        elif tag in STRUCTURAL_TAGS:
            if (
                not self._close(
                    HEADING_TAGS if tag in HEADING_TAGS else (tag,), SCOPE_TAGS
                )
                and tag == "p"
            ):
                self._attach(Element("p", {}, []))
        elif tag == "br":
            self.start(tag, {})
        elif (depth := self.innermost((tag,))) > self.structural_depths[-1]:
            self._close_from(depth)

    def _enter_parent_of(self, tag: str) -> None:
        """Pop the stack to the parent row, row group or table, inserting a parent if missing."""
        if tag in CELL_TAGS:
            parent_tags, implied_tag = ("tr",), "tr"
        else:
            parent_tags = ROW_GROUP_TAGS if tag == "tr" else ("table",)
            implied_tag = "tbody"
        if (depth := self.innermost(parent_tags)) >= self.innermost(("table",)):
            self._close_from(depth + 1)
        else:
            self.start(implied_tag, {})

    def _attach(self, node: Element | str) -> None:
        """Append a node, moving table content outside cells before the table (foster parenting)."""
        is_table_part = isinstance(node, Element) and node.tag in TABLE_PART_TAGS
        if self.open[-1].tag in TABLE_CONTAINER_TAGS and not is_table_part:
            self.open[self.innermost(("table",)) - 1].children.insert(-1, node)
        else:
            self.open[-1].children.append(node)

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str]) -> bool:
        depth = self.innermost(tags)
        in_scope = depth > 0 and depth >= self.innermost(scope_tags)
        if in_scope:
            self._close_from(depth)
        return in_scope

    def _close_from(self, depth: int) -> None:
        while len(self.open) > max(depth, 1):
            tag = self.open.pop().tag
            self.depths[tag].pop()
            if tag in STRUCTURAL_TAGS:
                self.structural_depths.pop()


def _parse_attributes(source: str) -> dict[str, str]:
    matches = reversed(ATTRIBUTE.findall(source))
    return {
        name.lower(): double or single or unquoted
        for name, double, single, unquoted in matches
    }


def decoded(text: str) -> str:
    """Decode HTML character references."""
    if "&" not in text:
        return text
    return unescape(OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
