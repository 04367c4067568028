"""Brute-force reference implementations of the page and hierarchy rules, one page at a time."""

import re
from functools import cache
from html.parser import HTMLParser

from tariffmill.plans.pages_sql import EDITION_PAGES
from tariffmill.plans.steps.repairs_sql import FIRST_CHAPTER_LINES
from tariffmill.schemas import CHAPTER_LABELS, LEVELS, OUTLINE_CELLS
from tests.support import run_sql, stored


class _TreeBuilder(HTMLParser):
    """Parse HTML into nested ``(tag, children)`` pairs."""

    def __init__(self):
        super().__init__()
        self.open = [("document", [])]

    def handle_starttag(self, tag, attrs):
        element = (tag, [])
        self.open[-1][1].append(element)
        self.open.append(element)

    def handle_endtag(self, tag):
        if any(name == tag for name, _ in self.open):
            while self.open.pop()[0] != tag:
                pass

    def handle_data(self, data):
        self.open[-1][1].append(data)


def _iter_descendants(element):
    for child in element[1]:
        yield child
        if isinstance(child, tuple):
            yield from _iter_descendants(child)


@cache
def html_rows(content: bytes | None) -> list[list[str]]:
    """Build the full document tree and return the cell texts of every table row."""
    parser = _TreeBuilder()
    parser.feed((content or b"").decode("cp932", "replace"))
    parser.close()

    def find_all(parent, tag):
        return [
            node
            for node in _iter_descendants(parent)
            if isinstance(node, tuple) and node[0] == tag
        ]

    def get_text(cell):
        return "".join(
            node for node in _iter_descendants(cell) if isinstance(node, str)
        ).strip()

    return [
        [get_text(cell) for cell in find_all(row, "td")]
        for row in find_all(parser.open[0], "tr")
    ]


@cache
def depth(name: str) -> int:
    return re.match("－*", name).end()


def is_caption(row: dict) -> bool:
    return row["major"] + row["minor"] == "" and row["name"][:1] == "第"


def parse_body_rows(page: dict) -> list[dict]:
    """Parse a page's rows after the preamble into dicts keyed by cell name."""
    return [
        {"row_no": row_no, **dict(zip(OUTLINE_CELLS, [*cells, None, None]))}
        for row_no, cells in enumerate(html_rows(page["content"]))
        if row_no >= 5 and len(cells) >= 3
    ]


def repaired(outline: list[dict], chapter: str) -> list[dict]:
    """Fill the blank cells of one outline, row by row. The input rows must be in order."""
    content_rows = [
        row
        for row in outline
        if not is_caption(row) and not (chapter == "72" and depth(row["name"]) > 5)
    ]
    empty_row = {"major": "", "minor": "", "name": ""}
    rows, previous_major = [], ""
    for row, next_row in zip(content_rows, [*content_rows[1:], empty_row]):
        major, name = row["major"], row["name"]
        match chapter == "80", major, depth(name):
            case False, "", 1 if depth(next_row["name"]) > 1:
                major = next_row["major"]
            case (_, "", 0):
                pass
            case (False, "", _) | (True, "", 1):
                major = previous_major
            case False, _, _:
                name = name or next_row["name"]
        rows.append(row | {"major": major, "name": name})
        previous_major = major
    for fill_depth in () if chapter == "80" else (4, 3, 2):
        rows = [
            (
                row | {"minor": row["minor"] or next_row["minor"]}
                if depth(row["name"]) == fill_depth
                else row
            )
            for row, next_row in zip(rows, [*rows[1:], empty_row])
        ]
    return [
        row | {"hs_code": (row["major"] + row["minor"]).replace(".", "")}
        for row in rows
    ]


def build_products(outline: list[dict], chapter: str) -> list[dict]:
    """Build one outline's products, scanning all headers to resolve each level's label."""
    rows = repaired(outline, chapter)
    headers = [row for row in rows if row["unit2"] == ""]

    def find_candidates(level: int, code: str, prefix_length: int) -> list[dict]:
        level_headers = (header for header in headers if depth(header["name"]) == level)
        return [
            header
            for header in level_headers
            if header["hs_code"][:prefix_length] == code[:prefix_length]
        ]

    def resolve_label(product: dict, level: int) -> str | None:
        code = product["hs_code"]
        product_depth = depth(product["name"])
        if level == product_depth:
            return product["name"]
        if level == 5 or (chapter == "80" and level > 0):
            return None
        candidates = find_candidates(level, code, level + 4)
        if level == 0 and chapter == "80":
            candidates = [header for header in candidates if header["name"]]
        elif level == 0:
            candidates = [
                header for header in candidates if header["hs_code"] == code[:4]
            ]
        if len(candidates) > 1 and level in ((1, 2, 3) if chapter == "72" else (2, 3)):
            candidates = find_candidates(level, code, level + 5)
        if (chapter, level, product_depth) == ("72", 4, 5) and re.match(
            "72149[0-9]{3}|72150000", code
        ):
            fallback_groups = (
                find_candidates(4, str(prefix), 8)
                for prefix in range(int(code[:8]), 72148999, -1)
            )
            candidates = next(
                (group for group in fallback_groups if len(group) == 1), []
            )
        return candidates[0]["name"] if len(candidates) == 1 else None

    return [
        row | {name: resolve_label(row, level) for level, name in enumerate(LEVELS)}
        for row in rows
        if row["unit2"] != ""
    ]


def load_labelled_pages(data_dir: str) -> list[dict]:
    """Load the stored pages, adding each page's chapter and chapter labels."""
    labels_by_chapter = {
        line["chapter"]: line
        for line in run_sql(data_dir, FIRST_CHAPTER_LINES).to_pylist()
    }
    pages = [
        page | {"chapter": page["url"][-6:][:2]}
        for page in stored(data_dir, "tariff_pages")
    ]
    return [
        page | labels_by_chapter.get(page["chapter"], dict.fromkeys(CHAPTER_LABELS))
        for page in pages
    ]


def build_page_master(page: dict) -> list[dict]:
    """Build the master rows for one page from :func:`load_labelled_pages`."""
    return [
        page | product
        for product in build_products(parse_body_rows(page), page["chapter"])
    ]


@cache
def crawl_masters(data_dir: str) -> list[dict]:
    """Build the master rows for every crawl."""
    pages_by_id = {page["page_id"]: page for page in load_labelled_pages(data_dir)}
    edition_pages = run_sql(
        data_dir, f"FROM ({EDITION_PAGES}) WHERE page_id IS NOT NULL"
    ).to_pylist()
    return [
        edition_page | row
        for edition_page in edition_pages
        for row in build_page_master(pages_by_id[edition_page["page_id"]])
    ]


def build_yearly_masters(data_dir: str) -> list[dict]:
    """Return the master rows of the latest non-empty crawl for each year and chapter."""
    start_times = {
        crawl["crawl_id"]: crawl["started_at"] for crawl in stored(data_dir, "crawls")
    }
    rows = sorted(
        crawl_masters(data_dir),
        key=lambda r: (start_times[r["crawl_id"]], r["crawl_id"]),
    )
    latest_crawl_ids = {
        (row["edition_year"], row["chapter"]): row["crawl_id"] for row in rows
    }
    return [
        row
        for row in rows
        if latest_crawl_ids[row["edition_year"], row["chapter"]] == row["crawl_id"]
    ]
