"""A minimal reference DOM built with the standard library's HTML parser."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

from rentlake.functions.markup import LINE_BREAK_TAGS, VOID_TAGS


@dataclass
class Node:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    @property
    def classes(self) -> set[str]:
        return set((self.attributes.get("class") or "").split())

    def descendants(self) -> Iterator["Node"]:
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.descendants()

    def select(self, selector: str) -> list["Node"]:
        return [
            node
            for node in self.descendants()
            if set(selector.split()) <= {*node.classes, f"<{node.tag}>"}
        ]

    def text_of(self, selector: str) -> str | None:
        return next((node.text() for node in self.select(selector)), None)

    def text(self) -> str:
        lines = (" ".join(line.split()) for line in "".join(self._pieces()).split("\n"))
        return "\n".join(line for line in lines if line)

    def _pieces(self) -> Iterator[str]:
        if self.tag in ("script", "style") or "hidden" in self.attributes:
            return
        separator = "\n" if self.tag in LINE_BREAK_TAGS else ""
        yield separator
        for child in self.children:
            yield from (
                child._pieces()
                if isinstance(child, Node)
                else [child.replace("\n", " ")]
            )
        yield separator


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Node("", {})]

    def handle_starttag(self, tag, attributes):
        parent = self.open[-1]
        node = Node(tag, dict(reversed(attributes)))
        if "hidden" in parent.attributes:
            node.attributes["hidden"] = None
        parent.children.append(node)
        if tag not in VOID_TAGS:
            self.open.append(node)

    def handle_endtag(self, tag):
        if depths := [depth for depth, node in enumerate(self.open) if node.tag == tag]:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        self.open[-1].children.append(data)


@cache
def parse(html: str) -> Node:
    builder = _TreeBuilder()
    has_truncated_tag = html.rfind("<") > html.rfind(">") and not html.endswith("<")
    builder.feed(html[: html.rfind("<")] if has_truncated_tag else html)
    builder.close()
    return builder.open[0]
