"""Split a web page into text lines and say where each one stands."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

#: Where a line stands: undecided by markup, inside the article, or in a part that is no article text.
OPEN, ARTICLE, ASIDE = 0, 1, 2

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|svg|math|iframe|object|textarea|select|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |<[/!?a-z][^>]*>?""",
    re.S | re.I | re.X,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop|hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)

#: Elements that end the line before them.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre section summary table "
    "tbody tfoot thead tr ul".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a sibling of the same kind closes, whose own end tag is often left out.
CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements that never hold article text.
ASIDE_ELEMENTS = {"nav", "aside", "form", "footer", "dialog", "menu", "button", "head"}
ASIDE_ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar form".split())
#: Words of class and id values that mark a part as no article text, even inside an article.
ASIDE_WORDS = set(
    "ad ads adsense advert adverts advertisement advertising sponsor sponsored promo promotion sidebar widget menu nav "
    "navbar navigation breadcrumb breadcrumbs cookie cookies consent gdpr notice newsletter subscribe subscription signup "
    "popup modal overlay comment comments respond replies disqus share sharing social related recommended login footer".split()
)
#: The same for parts outside an article only: an article has a header of its own.
OUTER_WORDS = {"header", "masthead", "banner", "topbar", "toolbar"}
#: Words of class and id values that name the page's main text.
MAIN_WORDS = set("article content main post entry story body text page wrapper container layout".split())
#: Elements that can hold a box of template text inside an article.
BOXES = {"div", "section", "ul", "ol", "dl", "table", "details"}


class Line(NamedTuple):
    text: str
    place: int
    #: Number of the innermost box inside the article whose name does not say what it holds; 0 if none.
    box: int = 0


def _names(values: dict[str, str]) -> set[str]:
    return set(re.findall(r"[a-z]+", f"{values.get('class', '')} {values.get('id', '')}"))


def _values(attributes: str) -> dict[str, str]:
    return {k.lower(): v.strip("\"'").lower() for k, v in _ATTRIBUTE.findall(attributes)} if attributes else {}


def _place(name: str, attributes: str, around: int) -> int:
    """Where text inside an element stands, given where the element stands."""
    if around == ASIDE or name in ASIDE_ELEMENTS or name == "header" and around != ARTICLE:
        return ASIDE
    values = _values(attributes)
    words = _names(values)
    role = values.get("role", "")
    if "hidden" in values or role in ASIDE_ROLES:
        return ASIDE
    marks = words & (ASIDE_WORDS if around == ARTICLE else ASIDE_WORDS | OUTER_WORDS)
    # "comments" is never the article; "content-with-sidebar" is.
    if name not in ("html", "body", "main") and marks and (marks & {"comment", "comments"} or not words & MAIN_WORDS):
        return ASIDE
    if name in ("article", "main") or role == "main" or values.get("itemprop") == "articlebody":
        return ARTICLE
    return around


def page_lines(page: str) -> list[Line]:
    """The page's blocks of text in order, references decoded and white space made single."""
    lines: list[Line] = []
    parts: list[str] = []
    open_elements: list[tuple[str, int, int]] = []
    place, box, boxes = OPEN, 0, 0

    def end_line() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append(Line(text, place, box))
        parts.clear()

    def close(names: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``names``, if none of ``within`` stands in between."""
        nonlocal place, box
        for i in range(len(open_elements) - 1, -1, -1):
            if open_elements[i][0] in names:
                end_line() if open_elements[i][0] in BLOCKS or open_elements[i][1] != place else None
                _, place, box = open_elements[i]
                del open_elements[i:]
                return
            if open_elements[i][0] in within:
                return

    at = 0
    for tag in _TAG.finditer(page):
        parts.append(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        block = name in BLOCKS
        if name in ("br", "td", "th", "img"):
            parts.append(" ")
        if tag["end"]:
            if block:
                end_line()
            close({name}, set())
            continue
        if block:
            end_line()
            close({"p"}, BLOCKS - {"p"})
        if name in CLOSED_BY_NEXT:
            close(CLOSED_BY_NEXT[name], {"ul", "ol", "dl", "table"})
        if name in VOID or tag["attributes"].endswith("/") and not block:
            continue
        inner = _place(name, tag["attributes"], place)
        if block or inner != place:
            if inner != place:
                end_line()
            open_elements.append((name, place, box))
            if place == inner == ARTICLE and name in BOXES and (named := _names(_values(tag["attributes"]))):
                boxes += 1
                box = 0 if named & MAIN_WORDS else boxes
            place = inner
    parts.append(page[at:])
    end_line()
    return lines


def common_positions(a: list[int], b: list[int]) -> list[int]:
    """Positions in ``a`` of a longest common subsequence of two lists.

    Equal beginnings and ends are matched at once, and values that only one
    side has are left out. The rest takes one bit per pair of positions.
    """
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    shared = set(a[start : len(a) - end]) & set(b[start : len(b) - end])
    left = [i for i in range(start, len(a) - end) if a[i] in shared]
    right = [x for x in b[start : len(b) - end] if x in shared]
    where: dict[int, int] = {}
    for j, x in enumerate(right):
        where[x] = where.get(x, 0) | 1 << j
    full = (1 << len(right)) - 1
    row, rows = full, [full]
    for i in left:
        met = row & where[a[i]]
        row = (row + met | row - met) & full
        rows.append(row)
    found, i, j = [], len(left), len(right)
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        elif not rows[i - 1] >> (j - 1) & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            found.append(left[i])
    return [*range(start), *found[::-1], *range(len(a) - end, len(a))]
