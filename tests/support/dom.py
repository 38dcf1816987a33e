"""Minimal DOM built on the standard library's HTML parser, used as an independent reference for extraction tests."""

import re
from collections.abc import Iterator
from html.parser import HTMLParser


class Node:
    def __init__(self, tag: str, attributes: dict, parent: "Node | None"):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.content = []
        if parent:
            parent.content.append(self)

    def children(self, tag: str | None = None) -> list["Node"]:
        return [
            node
            for node in self.content
            if isinstance(node, Node) and tag in (None, node.tag)
        ]

    def descendants(self) -> Iterator["Node"]:
        for child in self.children():
            yield child
            yield from child.descendants()

    def lineage(self) -> Iterator["Node"]:
        yield self
        if self.parent:
            yield from self.parent.lineage()

    def select(self, selector: str) -> list["Node"]:
        steps = re.findall(r"(?:\[.*?\]|\S)+", selector)
        return [node for node in self.descendants() if node._matches(steps)]

    def first(self, selector: str) -> "Node | None":
        return next(iter(self.select(selector)), None)

    def raw(self) -> str:
        return "".join(fragment for fragment in self._pieces() if fragment is not None)

    def shown(self) -> str:
        lines = [""]
        for fragment in self._pieces():
            lines += [""] if fragment is None else []
            lines[-1] += fragment or ""
        return "\n".join(" ".join(line.split()) for line in lines).strip()

    def _pieces(self) -> Iterator[str | None]:
        for item in self.content:
            yield from item._pieces() if isinstance(item, Node) else [item]
        if self.tag in ("br", "div", "p"):
            yield None

    def _matches(self, steps: list[str]) -> bool:
        *ancestor_steps, step = steps
        tag, operator, operand = re.fullmatch(r"(\w*)(.?)(.*?)\]?", step).groups()
        if not self.parent or tag not in ("", self.tag):
            return False
        name, _, value = operand.partition("=")
        is_match = {
            "": lambda: True,
            ".": lambda: operand in self.attributes.get("class", "").split(),
            "#": lambda: self.attributes.get("id") == operand,
            "[": lambda: self.attributes.get(name) == value,
            ":": lambda: [self]
            == self.parent.children(tag)[
                slice(-1, None) if operand == "last" else slice(1, 2)
            ],
        }[operator]()
        if not is_match or not ancestor_steps:
            return is_match
        if ancestor_steps[-1] == ">":
            return self.parent._matches(ancestor_steps[:-1])
        return any(
            ancestor._matches(ancestor_steps) for ancestor in self.parent.lineage()
        )


class _DomParser(HTMLParser):
    CLOSES = {
        "li": "li",
        "td": "td th",
        "th": "td th",
        "tr": "td th tr",
        "tbody": "td th tr thead tbody",
    }
    CLOSES |= dict.fromkeys(["p", "div", "table", "h1", "h3", "ul", "footer"], "p")

    def __init__(self):
        super().__init__()
        self.root = self.node = Node("", {}, None)

    def handle_starttag(self, tag, attrs):
        while self.node.tag in self.CLOSES.get(tag, "").split():
            self.node = self.node.parent
        if (self.node.tag, tag) == ("table", "tr"):
            self.node = Node("tbody", {}, self.node)
        node = Node(tag, {name: value or "" for name, value in attrs}, self.node)
        if tag not in ("br", "img", "input", "meta"):
            self.node = node

    def handle_endtag(self, tag):
        self.node = next(
            (node.parent for node in self.node.lineage() if node.tag == tag), self.node
        )

    def handle_data(self, data):
        if self.node.tag not in ("script", "style"):
            self.node.content.append(data)


def parse_page(html: str | None) -> Node:
    parser = _DomParser()
    parser.feed((html or "").replace("\r\n", "\n"))
    parser.close()
    return parser.root
