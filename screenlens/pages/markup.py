"""The one step that built-in functions cannot do: finding elements in markup that is not well-formed.

``parse`` repairs a page the way a browser does in the cases that sites rely on: omitted end tags, implied table
sections, any letter case, markup inside scripts, templates and comments, inline SVG and MathML, and pages that break
off. It does not move stray content out of tables or reopen misnested formatting. The work per tag does not grow with
the depth.
"""

import re
from collections.abc import Iterator
from functools import cache
from html import unescape
from html.entities import html5
from xml.etree.ElementTree import Element, TreeBuilder

# Stands in an element's text wherever a browser would start a new line. Pages cannot contain it.
LINE_BREAK = "\0"

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_REST_OF_TAG = rf"(?=[\s/>]){_ATTRIBUTES}"
_LITERAL_ELEMENT = rf"((?i:script|style|title|textarea)){_REST_OF_TAG}>(.*?)(?:</(?i:\1){_REST_OF_TAG}>?|\Z)"
_TAG = rf"(/?)([a-zA-Z][^\s/>]*+)(|{_ATTRIBUTES})>"
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\Z))"
_TRUNCATED_TAG = r"/?[a-zA-Z].*"
_DECLARATION = r"[!?/][^>]*+>?"
_CDATA = r"(!)\[CDATA\[(.*?)(?:\]\]>|\Z)"

# In SVG and MathML, which HTML calls foreign, no element holds literal text; CDATA sections do instead.
_MARKUP, _FOREIGN_MARKUP = (
    re.compile(
        f"<(?:{literal}|{_TAG}|{_COMMENT}|{_TRUNCATED_TAG}|{_DECLARATION})",
        re.DOTALL | re.ASCII,
    )
    for literal in (_LITERAL_ELEMENT, _CDATA)
)
_MARKUP_START = re.compile("<[a-zA-Z!?/]")
_FOREIGN_ROOT = re.compile("<(?i:svg|math)")
_ATTRIBUTE = re.compile(
    r"""([^\s/][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY_IN_ATTRIBUTE = re.compile(r"&(#\w+;?|[a-zA-Z0-9]++(?:;|(?!=)))")

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
    "header hgroup hr li main menu nav ol p pre section summary table ul".split()
)
_FORMATTING_TAGS = set("a b big code em font i nobr s small strike strong tt u".split())

# An open foreign element goes by its language, a space and its tag, so that no rule takes it for its HTML namesake.
_FOREIGN_NAMESPACES = {"svg", "math"}
_ANNOTATION = "math annotation-xml"
_HTML_ANNOTATION = "math html annotation-xml"
_INTEGRATION_POINTS = {
    "svg desc",
    "svg foreignobject",
    "svg title",
    "math mi",
    "math mn",
    "math mo",
    "math ms",
    "math mtext",
    _HTML_ANNOTATION,
}
_HTML_ENCODINGS = {"text/html", "application/xhtml+xml"}

# The tags that end a drawing or formula that was left open.
_FOREIGN_BREAKOUT_TAGS = _HEADING_TAGS | set(
    "b big blockquote body br center code dd div dl dt em embed head hr i img li listing menu meta nobr ol p pre "
    "ruby s small span strike strong sub sup table tt u ul var".split()
)

# What these hold is not part of the page.
_HIDDEN_TAGS = {"template", "svg script", "svg style", "math script", "math style"}

_SCOPE_BOUNDARIES = {"table", "caption", "td", "th", "template", *_INTEGRATION_POINTS}
_INLINE_SCOPE_BOUNDARIES = _SCOPE_BOUNDARIES | _BLOCK_TAGS
_LIST_ITEM_SCOPE_BOUNDARIES = _INLINE_SCOPE_BOUNDARIES - {"address", "div", "p"}
_TABLE_DEPTH = {
    "table": 0,
    "thead": 1,
    "tbody": 1,
    "tfoot": 1,
    "tr": 2,
    "td": 3,
    "th": 3,
}

# For a start tag and for an end tag: the open elements that it closes, and those that it does not look beyond.
_PARAGRAPH_CLOSE_RULE = ({"p"}, _SCOPE_BOUNDARIES)
_START_TAG_CLOSE_RULES = {
    **{tag: [_PARAGRAPH_CLOSE_RULE] for tag in _BLOCK_TAGS},
    **{
        tag: [_PARAGRAPH_CLOSE_RULE, (_HEADING_TAGS, _INLINE_SCOPE_BOUNDARIES)]
        for tag in _HEADING_TAGS
    },
    **{
        tag: [({"dd", "dt"}, _LIST_ITEM_SCOPE_BOUNDARIES), _PARAGRAPH_CLOSE_RULE]
        for tag in ("dd", "dt")
    },
    "li": [({"li"}, _LIST_ITEM_SCOPE_BOUNDARIES), _PARAGRAPH_CLOSE_RULE],
    "table": [({"table"}, _SCOPE_BOUNDARIES), _PARAGRAPH_CLOSE_RULE],
    "a": [({"a"}, _SCOPE_BOUNDARIES)],
}
_END_TAG_CLOSE_RULES = {
    **{tag: ({tag}, _SCOPE_BOUNDARIES) for tag in _BLOCK_TAGS | {"button"}},
    **{tag: (_HEADING_TAGS, _SCOPE_BOUNDARIES) for tag in _HEADING_TAGS},
    **{tag: ({tag}, {"table", "template"}) for tag in _TABLE_DEPTH},
    "li": ({"li"}, _SCOPE_BOUNDARIES | {"ol", "ul"}),
    "template": ({"template"}, set()),
}


def parse(html: str) -> Element:
    """The page's element tree. Each class ``x`` also appears as an attribute ``class.x``, for paths to test."""
    html = _normalise_html(html)
    tree = (
        _ForeignContentTreeBuilder() if _FOREIGN_ROOT.search(html) else _TreeBuilder()
    )
    parts = tree.cut(html)
    tree.add_text(unescape(next(parts)))
    for literal_tag, literal, is_end, tag, attributes, text in zip(*[parts] * 6):
        if is_end:
            tree.end(tag.lower())
        elif tag:
            tree.start(tag.lower(), attributes)
        elif literal_tag == "!":
            tree.add_text(literal)
        elif literal_tag:
            tree.add_literal_element(literal_tag.lower(), literal)
        if text:
            tree.add_text(unescape(text) if "&" in text else text)
    return tree.finish()


def find(root: Element, path: str) -> list[Element]:
    """The elements that an ElementTree path matches, each once and in document order."""
    matches = root.findall(path)
    return (
        list(filter(set(matches).__contains__, root.iter()))
        if len(matches) > 1
        else matches
    )


def text_of(element: Element) -> str:
    """All text inside the element, with ``LINE_BREAK`` marks."""
    return "".join(element.itertext())


class _TreeBuilder:
    """The elements that are open while a page is read, and the rules by which tags close them."""

    def __init__(self):
        self._builder = TreeBuilder()
        self._builder.start("page", {})
        self._open = [""]
        # Where in ``_open`` each tag's innermost element is, and for each element the next one out with its tag.
        self._innermost: dict[str, int] = {}
        self._next_out: list[int] = []
        # Formatting whose end tag came inside a block. It ends when that block does.
        self._overdue: set[int] = set()
        self._attributes_of = cache(_parse_attributes)
        self.add_text = self._builder.data

    def cut(self, html: str) -> Iterator[str | None]:
        """The page's leading text, then for each piece of markup the pattern's five groups and the text after it."""
        return iter(_MARKUP.split(html))

    def add_literal_element(self, tag: str, content: str) -> None:
        if content and tag in ("title", "textarea"):
            self._builder.start(tag, {})
            self.add_text(unescape(content))
            self._builder.end(tag)

    def start(self, tag: str, attributes: str = "") -> None:
        if depth := _TABLE_DEPTH.get(tag):
            if _TABLE_DEPTH.get(
                self._open[-1]
            ) != depth - 1 and not self._reach_table_depth(depth - 1):
                return
        elif tag in _START_TAG_CLOSE_RULES:
            for tags, limits in _START_TAG_CLOSE_RULES[tag]:
                if any(map(self._innermost.get, tags)):
                    self._close_nearest(tags, limits)
        self._push(tag, tag, attributes)
        if tag in _VOID_TAGS:
            self._close()

    def end(self, tag: str) -> None:
        if tag == self._open[-1]:
            self._close()
        elif (place := self._innermost.get(tag)) and tag not in ("body", "html"):
            if tag in _FORMATTING_TAGS and self._nearest(
                _BLOCK_TAGS
            ) > place > self._nearest(_SCOPE_BOUNDARIES):
                self._overdue.add(place)
            else:
                self._close_nearest(
                    *_END_TAG_CLOSE_RULES.get(tag, ({tag}, _INLINE_SCOPE_BOUNDARIES))
                )
        elif tag in _HEADING_TAGS:
            self._close_nearest(_HEADING_TAGS, _SCOPE_BOUNDARIES)
        elif tag in ("br", "p"):
            self.add_text(LINE_BREAK)

    def finish(self) -> Element:
        while len(self._open) > 1:
            self._close()
        return self._builder.end("page")

    def _push(self, tag: str, name: str, attributes: str) -> None:
        self._builder.start(tag, self._attributes_of(attributes))
        self._next_out.append(self._innermost.get(name, 0))
        self._innermost[name] = len(self._open)
        self._open.append(name)

    def _close(self) -> None:
        while True:
            tag = self._open.pop()
            self._innermost[tag] = self._next_out.pop()
            if tag in ("br", "div", "p"):
                self.add_text(LINE_BREAK)
            element = self._builder.end(tag.rpartition(" ")[2])
            if tag in _HIDDEN_TAGS:
                element[:], element.text = [], None
            if not self._overdue or len(self._open) - 1 not in self._overdue:
                return
            self._overdue.remove(len(self._open) - 1)

    def _nearest(self, tags: set[str]) -> int:
        """The place of the innermost open element with one of these tags, or 0."""
        return max(filter(None, map(self._innermost.get, tags)), default=0)

    def _close_nearest(self, tags: set[str], limits: set[str]) -> None:
        if self._open[-1] in tags:
            self._close()
        elif (place := self._nearest(tags)) and place >= self._nearest(limits):
            while len(self._open) > place:
                self._close()

    def _reach_table_depth(self, depth: int) -> bool:
        """Close or imply elements until a table, section or row is the innermost; false outside any table."""
        if self._innermost.get("table", 0) <= self._innermost.get("template", 0):
            return False
        while _TABLE_DEPTH.get(self._open[-1], depth + 1) > depth:
            self._close()
        for implied in ("tbody", "tr")[_TABLE_DEPTH[self._open[-1]] : depth]:
            self.start(implied)
        return True


class _ForeignContentTreeBuilder(_TreeBuilder):
    """For a page with SVG or MathML. There ``/>`` closes an element, and the open ones decide what is markup."""

    def __init__(self):
        super().__init__()
        # For the place of each open foreign element, where its unbroken run of foreign ancestors starts.
        self._run_start: dict[int, int] = {}

    def cut(self, html: str) -> Iterator[str | None]:
        """Like the plain cut, but each piece of markup is read only when the tree has taken in all before it."""
        done = 0
        while opening := _MARKUP_START.search(html, done):
            yield html[done : (start := opening.start())]
            innermost = self._open[-1]
            is_foreign = " " in innermost and (
                innermost not in _INTEGRATION_POINTS
                or html.startswith("<![CDATA[", start)
            )
            found = (_FOREIGN_MARKUP if is_foreign else _MARKUP).match(html, start)
            yield from found.groups()
            done = found.end()
        yield html[done:]

    def start(self, tag: str, attributes: str = "") -> None:
        if " " not in self._open[-1] and tag not in _FOREIGN_NAMESPACES:
            return super().start(tag, attributes)
        if (
            tag in _FOREIGN_BREAKOUT_TAGS
            or tag == "font"
            and self._attributes_of(attributes).keys() & {"color", "face", "size"}
        ):
            self._leave_foreign()
        takes_html = not self._language() or self._open[-1] in _INTEGRATION_POINTS
        if takes_html and tag not in _FOREIGN_NAMESPACES:
            return super().start(tag, attributes)
        is_root = takes_html or (self._open[-1], tag) == (_ANNOTATION, "svg")
        name = f"{tag if is_root else self._language()} {tag}"
        if (
            name == _ANNOTATION
            and self._attributes_of(attributes).get("encoding", "").lower()
            in _HTML_ENCODINGS
        ):
            name = _HTML_ANNOTATION
        place = len(self._open)
        self._run_start[place] = (
            self._run_start[place - 1] if self._language() else place
        )
        self._push(tag, name, attributes)
        if _is_self_closing(attributes):
            self._close()

    def end(self, tag: str) -> None:
        if tag in ("br", "p"):
            self._leave_foreign()
        elif " " in self._open[-1]:
            place = self._nearest({f"svg {tag}", f"math {tag}", f"math html {tag}"})
            if place >= self._run_start[len(self._open) - 1]:
                while len(self._open) > place:
                    self._close()
                return
        super().end(tag)

    def _language(self) -> str:
        """``svg`` or ``math`` if the innermost open element is foreign, and otherwise ``''``."""
        language, is_foreign, _ = self._open[-1].partition(" ")
        return is_foreign and language

    def _leave_foreign(self) -> None:
        while self._language() and self._open[-1] not in _INTEGRATION_POINTS:
            self._close()


def _is_self_closing(attributes: str) -> bool:
    """Whether a tag ends in ``/>``. A slash at the end of an unquoted value belongs to the value."""
    return attributes.endswith("/") and all(
        found.end() < len(attributes) for found in _ATTRIBUTE.finditer(attributes)
    )


def _normalise_html(html: str) -> str:
    """One kind of line end, no ``LINE_BREAK``, and no character number too long for Python to convert."""
    html = html.replace("\r\n", "\n").replace("\r", "\n").replace(LINE_BREAK, "")
    return re.sub("&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", html)


def _parse_attributes(source: str) -> dict[str, str]:
    values = {}
    for name, *quoted in _ATTRIBUTE.findall(source):
        value = "".join(quoted)
        values.setdefault(
            name.lower(),
            _ENTITY_IN_ATTRIBUTE.sub(_decode_entity, value) if "&" in value else value,
        )
    for name in values.get("class", "").split():
        values[f"class.{name}"] = ""
    return values


def _decode_entity(entity: re.Match) -> str:
    """Only whole entity names count inside an attribute, so ``&region=1`` in an address stays as it is."""
    return (
        unescape(entity[0]) if entity[1][0] == "#" or entity[1] in html5 else entity[0]
    )
