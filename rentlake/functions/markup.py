"""Lenient HTML parser for selecting elements in a page and extracting their visible text."""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache
from html import unescape

from rentlake.functions.text import WHITE_SPACE

# Void elements have no content; line break elements start and end a line of text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
LINE_BREAK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)

WHOLE_PAGE = -1

_MARKUP = re.compile(
    r"""
    <(?:
        (                                                   # a tag, perhaps cut off by the page's end,
            (?:/[a-zA-Z]|((?i:script|style))(?=[\s/>])|[a-zA-Z]) [^>=]*+
            (?:>|(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|)[^>=]*+)*+>?)
        )
        (?(2)[^<]*+(?:<(?!/(?i:\2)[\s/>])[^<]*+)*+)         # with the content of a script or style,
      | !--(?:-?>|.*?(?:-->|\Z))                            # or a comment,
      | [!?/][^>]*+>?                                       # or a declaration
    )
    """,
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""", re.ASCII
)
_CLASS_NAME = re.compile(r"\S+", re.ASCII)
_LONG_REFERENCE = re.compile("&#([0-9]{9,})")
_SPACES = re.compile(f"[{WHITE_SPACE}]+")

# An element's selector keys are its CSS classes and its tag name, written as `<name>`.
SelectorKeys = frozenset[str]
Tag = tuple[str, SelectorKeys | None, bool, str | None]


def decode_entities(text: str) -> str:
    """Decode HTML character references. Out-of-range numeric references of any length become U+FFFD."""
    return unescape(
        _LONG_REFERENCE.sub(lambda match: f"&#{match[1].lstrip('0')[:8] or 0}", text)
    )


def _parse_tag(source: str | None) -> Tag:
    """Return a tag's name, selector keys (start tags only), has-content flag and text separator (None if hidden)."""
    if source is None or not source.endswith(">"):
        return "", None, False, ""
    tokens = list(_ATTRIBUTE.finditer(source))
    name = tokens[0][1].lower()
    if source.startswith("/"):
        return name, None, False, ""
    attrs = {
        attribute[1].lower(): attribute[2] or "" for attribute in reversed(tokens[1:])
    }
    classes = (
        _CLASS_NAME.findall(decode_entities(attrs["class"].strip("\"'")))
        if "class" in attrs
        else []
    )
    # A trailing slash in an unquoted attribute value is part of the value and does not self-close the tag.
    has_content = name not in VOID_TAGS and not source.endswith("/>", tokens[-1].end())
    separator = "\n" if name in LINE_BREAK_TAGS else ""
    return (
        name,
        frozenset([f"<{name}>", *classes]),
        has_content,
        None if "hidden" in attrs else separator,
    )


def selector_marks(selector: str) -> list[str]:
    """Return the keys that a selector requires: its classes and optional `<name>`."""
    return [
        key.lower() if key.startswith("<") else key
        for key in _CLASS_NAME.findall(selector)
    ]


def class_list(keys: SelectorKeys) -> str:
    """Return an element's classes as a space-separated string, sorted by code point."""
    return " ".join(sorted(key for key in keys if not key.startswith("<")))


class Page:
    """A parsed HTML page whose elements are identified by the position of their start tag.

    Unclosed elements end with their parent or the page. Unmatched end tags are ignored.
    """

    def __init__(self, html: str, parse_tag: Callable[[str | None], Tag] = _parse_tag):
        # Even positions hold text; odd positions hold each tag's rendered output, a newline or an empty string.
        parts = _MARKUP.split(html.replace("\n", " "))
        del parts[2::3]
        tags = parts[1::2]
        parts[1::2] = [""] * len(tags)
        starts, ends, hidden = defaultdict(list), {}, []
        open_names, open_elements = [], []
        for position, (name, keys, has_content, separator) in zip(
            range(1, len(parts), 2), map(parse_tag, tags)
        ):
            if keys:
                starts[keys].append(position)
                if separator:
                    parts[position] = separator
                elif separator is None:
                    hidden.append(position)
                if has_content:
                    open_names.append(name)
                    open_elements.append((position, separator))
                else:
                    ends[position] = position
            elif name in open_names:
                closed_name = None
                while closed_name != name:
                    closed_name = open_names.pop()
                    start, separator = open_elements.pop()
                    ends[start] = position
                    if separator != "":
                        parts[position] = separator or ""
        for start in [WHOLE_PAGE, *(start for start, _ in open_elements)]:
            ends[start] = len(parts)
        for start in hidden:
            parts[start : ends[start]] = [""] * (ends[start] - start)
        self.starts: dict[SelectorKeys, list[int]] = starts
        self.ends: dict[int, int] = ends
        self.parts: list[str] = parts

    def find(self, selector: str | None) -> list[int]:
        """Return the elements that match a selector, in document order."""
        if selector is None:
            return []
        required_keys = set(selector_marks(selector))
        return sorted(
            [
                start
                for keys, starts in self.starts.items()
                if required_keys <= keys
                for start in starts
            ]
        )

    def first(self, elements: list[int], ancestor: int = WHOLE_PAGE) -> int | None:
        """Return the first of `elements` that is a descendant of `ancestor`, or None."""
        index = bisect_right(elements, ancestor)
        return (
            elements[index]
            if index < len(elements) and elements[index] < self.ends[ancestor]
            else None
        )

    def text(self, element: int | None) -> str | None:
        """Return the element's visible text, with entities decoded, whitespace collapsed and one line per block."""
        if element is None:
            return None
        parts = self.parts[element + 1 : self.ends[element]]
        text = "".join(parts)
        if "&" in text:
            text = "".join(
                [
                    decode_entities(part).replace("\n", " ") if "&" in part else part
                    for part in parts
                ]
            )
        if "\n" not in text:
            return _normalize_line(text)
        return "\n".join(filter(None, map(_normalize_line, text.split("\n"))))


def make_page_parser() -> Callable[[str], Page]:
    """Return a page parser with an LRU cache of parsed tags, since tags repeat across a site's pages."""
    parse_tag = lru_cache(maxsize=4096)(_parse_tag)
    return lambda html: Page(html, parse_tag)


def _normalize_line(line: str) -> str:
    single_spaces_only = line.isprintable() and "  " not in line
    return (line if single_spaces_only else _SPACES.sub(" ", line)).strip(" ")
