"""Extract table cell text from an HTML page. This module runs in the Python workers."""

import re
from html import unescape

# Pages declare Shift_JIS but are encoded as cp932. Only cp932 decodes 81 7C as the indent marker.
ENCODING = "cp932"

# By far the most common text that needs unescaping.
_BLANK_CELL = "&nbsp;"

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+(?:>|\Z)"""

# Matches all non-text markup and captures the names of table structure tags.
# A redundant ``</td>`` is consumed with the cell-ending tag after it, which halves the match count.
_MARKUP = re.compile(
    rf"""<(?:
        (?:/td><(?!table))? (/?t(?:d|r|h|able)) (?:>|(?=[\s/]){_ATTRIBUTES})
      | !--.*?(?:-->|\Z)
      | (?:script|style)\b.*?(?:</(?:script|style)\s*>|\Z)
      | /?[a-z]{_ATTRIBUTES}
      | [!?][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


def decode(content: bytes) -> str:
    """Decode a page as cp932, replacing each invalid byte with U+FFFD."""
    return content.decode(ENCODING, errors="replace")


def decode_either(content: bytes) -> str:
    """Decode as UTF-8 if most non-ASCII characters are valid, else fall back to :func:`decode`."""
    text = content.decode("utf-8-sig", errors="replace")
    n_non_ascii = len(text) - len(text.encode("ascii", errors="ignore"))
    return (
        text
        if 4 * text.count("\N{REPLACEMENT CHARACTER}") < n_non_ascii
        else decode(content)
    )


def parse_table_rows(page: str, include_nested: bool = True) -> list[list[str]]:
    """Return the stripped text of each ``td`` in each ``tr``, both in start-tag order.

    A nested table always produces its own rows. With ``include_nested``, its text is also added
    to the enclosing cells, and its cells to the enclosing rows. Omitted end tags are
    implied, as in a browser.
    """
    tokens = _MARKUP.split(page)
    rows = []
    table_stack = []
    ancestors = table_stack if include_nested else ()
    row = cell = None
    for tag, text in zip(tokens[1::2], tokens[2::2]):
        match tag and tag.lower():
            case "td":
                cell = []
                if row is not None:
                    row.append(cell)
                for outer_row, _ in ancestors:
                    if outer_row is not None:
                        outer_row.append(cell)
            case "tr":
                row, cell = [], None
                rows.append(row)
            case "/tr":
                row = cell = None
            case "/td" | "th":
                cell = None
            case "table":
                table_stack.append((row, cell))
                row = cell = None
            case "/table":
                row, cell = table_stack.pop() if table_stack else (None, None)
        if text:
            if "&" in text:
                text = "\N{NO-BREAK SPACE}" if text == _BLANK_CELL else unescape(text)
            if cell is not None:
                cell.append(text)
            for _, outer_cell in ancestors:
                if outer_cell is not None:
                    outer_cell.append(text)
    return [["".join(cell).strip() for cell in row] for row in rows]
