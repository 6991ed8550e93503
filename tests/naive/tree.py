"""A document tree built with the standard library's HTML parser."""

import re
from html.parser import HTMLParser

VOID_ELEMENTS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "wbr",
}


class Element:
    def __init__(self, name, attributes=(), parent=None):
        self.name = name
        self.attributes = {key: value or "" for key, value in reversed(attributes)}
        self.parent = parent
        self.children = []

    def get(self, attribute):
        return self.attributes.get(attribute)

    def descendants(self):
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def all(self, name, *classes):
        return [
            element
            for element in self.descendants()
            if element.name == name
            and set(classes)
            <= set(re.split(r"[ \t\r\n\f]", element.get("class") or ""))
        ]

    def first(self, name, *classes):
        return next(iter(self.all(name, *classes)), None)

    def hrefs(self):
        return [a.get("href") for a in self.all("a") if a.get("href") is not None]

    @property
    def text(self):
        if self.name in ("script", "style"):
            return ""
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Element("")

    def _nearest(self, *names):
        element = self.current
        while element and element.name not in names:
            element = element.parent
        return element

    def handle_starttag(self, tag, attrs):
        if tag == "li":
            ancestor = self._nearest("li", "ul", "ol", "menu")
            if ancestor and ancestor.name == "li":
                self.current = ancestor.parent
        element = Element(tag, attrs, self.current)
        self.current.children.append(element)
        if tag not in VOID_ELEMENTS:
            self.current = element

    def handle_endtag(self, tag):
        element = self._nearest(tag)
        if element:
            self.current = element.parent

    def handle_data(self, data):
        self.current.children.append(data)


def parse(html):
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root
