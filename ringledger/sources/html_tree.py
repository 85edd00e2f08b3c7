"""A small element tree built with the standard library's HTML parser.

Stored pages are parsed one at a time inside Spark tasks.  The tree keeps
elements, attributes and text in document order; entities are decoded;
unclosed elements (truncated pages) are closed at the end and stray end
tags are ignored, so no page makes the parser fail.
"""

from __future__ import annotations

from html.parser import HTMLParser

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
         "param", "source", "track", "wbr"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list["Node | str"] = []
        self.parent = parent

    def walk(self):
        """Descendant elements and texts in document order, however deep."""
        open_ = [iter(self.children)]
        while open_:
            child = next(open_[-1], None)
            if child is None:
                open_.pop()
                continue
            yield child
            if isinstance(child, Node):
                open_.append(iter(child.children))

    def iter(self, tag: str | None = None):
        """Descendant elements in document order."""
        return (n for n in self.walk() if isinstance(n, Node) and (tag is None or n.tag == tag))

    def strings(self):
        """Descendant text nodes in document order."""
        return (s for s in self.walk() if isinstance(s, str))

    def text(self) -> str:
        return "".join(self.strings())

    def joined_text(self, sep: str = " ") -> str:
        """Text pieces trimmed, blanks dropped, joined by ``sep``."""
        return sep.join(s.strip() for s in self.strings() if s.strip())

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_class(self, name: str) -> bool:
        return name in self.classes()

    def class_contains(self, part: str) -> bool:
        return part in (self.attrs.get("class") or "")

    def href(self) -> str:
        return self.attrs.get("href") or ""


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v or "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in _VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(Node(tag, {k: (v or "") for k, v in attrs}, self.cur))

    def handle_endtag(self, tag):
        node = self.cur
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.cur = node.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse(html: str | None) -> Node:
    """Element tree of ``html``; an empty tree for missing or broken input."""
    b = _Builder()
    if html:
        try:
            b.feed(html)
            b.close()
        except AssertionError:  # the parser's answer to an unknown <![ declaration: keep what came before
            pass
    return b.root
