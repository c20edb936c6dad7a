"""Render the visible content of an HTML page as plain text.

Paragraphs are separated by a blank line and other blocks by a line break. List items get a bullet
or number and a hanging indent. Table cells are padded into columns; a table that is too wide or too
deeply nested is treated as a layout table, and its cells are rendered as plain blocks.

Visibility is determined by the HTML standard's hidden elements, the `hidden` and `open` attributes,
and the `display` and `visibility` properties in inline styles and in screen style sheet rules with
a single tag, class or id selector. Input buttons and text fields are rendered as their value.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from string import ascii_lowercase
from typing import NamedTuple

from scenevault.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Element,
    Page,
    decoded,
)

# Elements whose content is not rendered by a browser with scripting enabled.
HIDDEN_TAGS = frozenset(
    "annotation audio canvas datalist defs desc iframe metadata noembed noframes noscript rp"
    " script style template title video".split()
)
PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
PARAGRAPH_TAGS = (
    HEADING_TAGS | LIST_TAGS | frozenset("blockquote dl figure hr p pre table".split())
)
LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | frozenset("caption legend option".split())
LINE_BREAKS = dict.fromkeys(LINE_BREAK_TAGS, 1) | dict.fromkeys(PARAGRAPH_TAGS, 2)
INDENT_BY_TAG = {"blockquote": "  ", "dd": "  "}
NON_TEXT_INPUT_TYPES = frozenset(
    "checkbox color file hidden image password radio range".split()
)
ROMAN_DIGITS = ("", "i", "ii", "iii", "iv", "v", "vi", "vii", "viii", "ix")

# Padding limits that keep the output size proportional to the input. They never drop content.
MAX_INDENT = 60
MAX_TABLE_WIDTH = 240
MAX_TABLE_DEPTH = 8
COLUMN_GAP = 2

COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\r\f][ \t\n\r\f]*| [ \t\n\r\f]+")
CSS_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space|text-align)\s*:\s*([\w-]+)\s*+(!\s*+important)?"
)
CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
CSS_TOKEN = re.compile(r"([^{}]*+)([{}]|\Z)")
INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")


class _TextFlow:
    """Output buffer that defers line breaks and spaces until visible text follows them."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.owed_breaks = 0
        self.owed_space = False
        self.indent = self.line_start = ""

    def separate(self, n_breaks: int) -> None:
        self.owed_breaks = max(self.owed_breaks, n_breaks)

    def add(self, text: str, preformatted: bool) -> None:
        if preformatted:
            for line_index, line in enumerate(re.split(r"\r\n?|\n", text)):
                self.owed_breaks += line_index > 0
                self._write(line)
        else:
            text = COLLAPSIBLE_WHITESPACE.sub(" ", text)
            self.owed_space |= text.startswith(" ")
            self._write(text.strip(" "))
            self.owed_space |= text.endswith(" ")

    def text(self) -> str:
        return "".join(self.parts).replace("\xa0", " ").rstrip()

    def _write(self, text: str) -> None:
        if not text:
            return
        if self.owed_breaks or not self.parts:
            self.parts.append(
                "\n" * self.owed_breaks * bool(self.parts) + self.line_start
            )
            self.line_start = self.indent
        elif self.owed_space:
            self.parts.append(" ")
        self.parts.append(text)
        self.owed_breaks, self.owed_space = 0, False


class _ListNumbering:
    """Generates the bullet or number for each item of a list."""

    def __init__(self, element: Element) -> None:
        self.ordered = element.tag == "ol"
        self.kind = element.attributes.get("type", "1")
        self.step = -1 if "reversed" in element.attributes else 1
        n_items = sum(getattr(child, "tag", "") == "li" for child in element.children)
        self.upcoming = _get_int_attribute(
            element, "start", 1 if self.step > 0 else n_items
        )

    def marker(self, item: Element) -> str:
        if not self.ordered:
            return "* "
        number = _get_int_attribute(item, "value", self.upcoming)
        self.upcoming = number + self.step
        return f"{_format_list_number(number, self.kind)}. "


class _Context(NamedTuple):
    """Rendering state that an element inherits from its parent."""

    flow: _TextFlow
    visible: bool = True
    preformatted: bool = False
    numbering: _ListNumbering | None = None
    table_depth: int = 0


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]
    align: str | None


LayoutSteps = Iterator[tuple[Element, _Context]]

# A CSS declaration: (property name, value, `!important` or an empty string).
Declaration = tuple[str, str, str]


def render_text(page: Page) -> str:
    """Render a page as text, using a generator stack as nesting can exceed the recursion limit."""
    layout = _Layout(page.style_sheets)
    flow = _TextFlow()
    stack = [layout.children(page.body, _Context(flow))]
    while stack:
        if step := next(stack[-1], None):
            stack.append(layout.element(*step))
        else:
            stack.pop()
    return flow.text()


class _Layout:
    """Layout engine whose methods write text and yield child elements for the caller to render."""

    def __init__(self, style_sheets: list[str]) -> None:
        self.rules = _parse_css_rules(CSS_COMMENT.sub("", "\n".join(style_sheets)))

    def element(self, element: Element, context: _Context) -> LayoutSteps:
        if (style := self._style(element)) is None:
            return
        tag = element.tag
        flow = context.flow
        marker = INDENT_BY_TAG.get(element.tag, "")
        n_breaks = (
            1 if tag in LIST_TAGS and context.numbering else LINE_BREAKS.get(tag, 0)
        )
        if style:
            context = _inherit_context(context, style)
            display = style.get("display", "")
            if display.startswith("inline") and tag != "table":
                n_breaks = 0
            elif display in ("block", "flex", "grid", "list-item"):
                n_breaks = n_breaks or 1
        if tag == "br":
            flow.owed_breaks += 1
        elif tag == "input":
            element = element._replace(children=_input_text(element))
        elif tag in LIST_TAGS:
            context = context._replace(numbering=_ListNumbering(element))
        if not n_breaks:
            yield from self.children(element, context)
            return
        if tag == "li":
            marker = context.numbering.marker(element) if context.numbering else "* "

        flow.separate(n_breaks)
        outer_indent = flow.indent
        if marker:
            flow.line_start = flow.line_start[:MAX_INDENT] + marker
            flow.indent = " " * len(flow.line_start)
        if tag == "table" and context.table_depth < MAX_TABLE_DEPTH:
            yield from self._table(
                element, context._replace(table_depth=context.table_depth + 1)
            )
        else:
            yield from self.children(element, context)
        flow.indent, flow.line_start = (
            outer_indent,
            flow.line_start[: len(outer_indent)],
        )
        flow.separate(n_breaks)

    def children(self, element: Element, context: _Context) -> LayoutSteps:
        children = element.children
        if element.tag == "details" and "open" not in element.attributes:
            children = [
                child for child in children if getattr(child, "tag", "") == "summary"
            ][:1]
        elif (
            element.tag in PREFORMATTED_TAGS
            and children
            and isinstance(children[0], str)
        ):
            children = [
                children[0].removeprefix("\r").removeprefix("\n"),
                *children[1:],
            ]
        for child in children:
            if not isinstance(child, str):
                yield child, context
            elif context.visible:
                context.flow.add(child, context.preformatted)

    def _table(self, table: Element, context: _Context) -> LayoutSteps:
        rows: list[list[_Cell]] = []
        order = {"caption": 0, "thead": 1, "tbody": 2, "tfoot": 3}
        groups = sorted(table.children, key=lambda child: order[child.tag])
        for group, _, group_context in self._shown(groups, context):
            if group.tag == "caption":
                yield group, context
                continue
            rowspan_ends: dict[int, int] = {}
            for row, _, row_context in self._shown(group.children, group_context):
                rows.append([])
                column = 0
                for cell, style, cell_context in self._shown(row.children, row_context):
                    flow = _TextFlow()
                    yield cell, cell_context._replace(flow=flow, numbering=None)
                    while rowspan_ends.get(column, 0) > len(rows):
                        column += 1
                    colspan = min(
                        max(_get_int_attribute(cell, "colspan", 1), 1), MAX_TABLE_WIDTH
                    )
                    if (
                        rowspan := _get_int_attribute(cell, "rowspan", 1)
                    ) > 1 and column < MAX_TABLE_WIDTH:
                        spanned_columns = range(column, column + colspan)
                        rowspan_ends.update(
                            dict.fromkeys(spanned_columns, len(rows) + rowspan)
                        )
                    align = (
                        style.get("text-align")
                        or cell.attributes.get("align", "").lower()
                    )
                    rows[-1].append(
                        _Cell(column, colspan, flow.text().split("\n"), align)
                    )
                    column += colspan
        context.flow.add("\n".join(_render_table_lines(rows)), preformatted=True)

    def _shown(
        self, elements: list[Element], context: _Context
    ) -> Iterator[tuple[Element, dict[str, str], _Context]]:
        for element in elements:
            if (style := self._style(element)) is not None:
                yield element, style, _inherit_context(context, style)

    def _style(self, element: Element) -> dict[str, str] | None:
        """Return the CSS properties set on an element, or None if it is not displayed."""
        tag, attributes, _ = element
        if tag in HIDDEN_TAGS or "hidden" in attributes:
            return None
        if tag == "dialog" and "open" not in attributes:
            return None
        declarations = [("white-space", "pre", "")] if tag in PREFORMATTED_TAGS else []
        if self.rules:
            classes = [f".{name}" for name in attributes.get("class", "").split()]
            for selectors in ([tag], classes, [f"#{attributes.get('id', '')}"]):
                matched = (
                    rule
                    for selector in selectors
                    for rule in self.rules.get(selector, {}).values()
                )
                declarations += [declaration for _, declaration in sorted(matched)]
        if "style" in attributes:
            declarations += CSS_DECLARATION.findall(attributes["style"].lower())
        style = {name: value for name, value, _ in declarations}
        style |= {name: value for name, value, important in declarations if important}
        return None if style.get("display") == "none" else style


def _parse_css_rules(
    css: str,
) -> dict[str, dict[tuple[str, bool], tuple[int, Declaration]]]:
    """Map each selector to its last declarations and their source order, skipping conditional rules."""
    rules, selectors, depth = defaultdict(dict), "", 0
    for position, (text, brace) in enumerate(CSS_TOKEN.findall(css)):
        if brace == "{":
            selectors = text.rpartition(";")[2] if depth == 0 else selectors
            depth = depth + 1
        elif depth > 0 and (depth := depth - 1) == 0:
            declarations = {
                (name, bool(important)): (position, (name, value, important))
                for name, value, important in CSS_DECLARATION.findall(text.lower())
            }
            for selector in selectors.split(",") if declarations else ():
                rules[selector.strip()] |= declarations
    return rules


def _input_text(element: Element) -> list[str]:
    value, input_type = (element.attributes.get(name, "") for name in ("value", "type"))
    return (
        [f" {decoded(value)} "]
        if value and input_type.lower() not in NON_TEXT_INPUT_TYPES
        else []
    )


def _format_list_number(number: int, list_type: str) -> str:
    """Format a number according to the list's `type` attribute, falling back to decimal."""
    text = ""
    if list_type in ("a", "A") and number > 0:
        while number:
            number, letter_index = divmod(number - 1, len(ascii_lowercase))
            text = ascii_lowercase[letter_index] + text
    elif list_type in ("i", "I") and 0 < number < 4000:
        for digit, letters in zip(
            f"{number:04}", ("m--", "cdm", "xlc", "ivx"), strict=True
        ):
            text += ROMAN_DIGITS[int(digit)].translate(str.maketrans("ivx", letters))
    return (text.upper() if list_type.isupper() else text) or str(number)


def _inherit_context(context: _Context, style: dict[str, str]) -> _Context:
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = context._replace(visible=style["visibility"] == "visible")
    if "white-space" in style:
        context = context._replace(preformatted=style["white-space"].startswith("pre"))
    return context


def _render_table_lines(rows: list[list[_Cell]]) -> Iterator[str]:
    non_empty_cells = [cell for row in rows for cell in row if any(cell.lines)]
    widths: dict[int, int] = defaultdict(int)
    for cell in sorted(non_empty_cells, key=lambda cell: cell.span):
        spanned_width = sum(
            widths.get(cell.column + offset, 0) for offset in range(cell.span)
        )
        extra_width = max(map(_display_width, cell.lines)) + COLUMN_GAP - spanned_width
        widths[cell.column + cell.span - 1] += max(extra_width, 0)
    n_columns = max(widths, default=0) + 1
    if sum(widths.values()) > MAX_TABLE_WIDTH or n_columns > 2 * MAX_TABLE_WIDTH:
        yield from (line for cell in non_empty_cells for line in cell.lines)
        return
    offsets = [0, *accumulate(widths[column] for column in range(n_columns))]
    for row in rows:
        cells = [cell for cell in row if any(cell.lines)]
        lines = [""] * max((len(cell.lines) for cell in cells), default=0)
        for column, span, cell_lines, align in cells:
            for line_index, text in enumerate(cell_lines):
                padding = (
                    offsets[column + span]
                    - offsets[column]
                    - COLUMN_GAP
                    - _display_width(text)
                )
                start = offsets[column] + {
                    "right": padding,
                    "center": padding // 2,
                }.get(align, 0)
                lines[line_index] += (
                    " " * (start - _display_width(lines[line_index])) + text
                )
        yield from (line.rstrip() for line in lines)


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii() or len(text) > 2 * MAX_TABLE_WIDTH:
        return len(text)
    n_wide = sum(unicodedata.east_asian_width(char) in ("W", "F") for char in text)
    return (
        len(text)
        + n_wide
        - sum(unicodedata.category(char) in ("Mn", "Cf") for char in text)
    )


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
