"""Per-page HTML field extraction used inside Arrow batch tasks.

A page is parsed once with the standard library's ``html.parser`` into a
small element tree, and a spec of CSS selectors is evaluated against it. Only
raw strings leave the task: for a text field, the element's stripped,
non-empty text nodes (null when no element matches); for an attribute, its
value. All interpretation of those strings happens in Spark expressions.

Supported selectors: tag, ``.class``, ``#id``, ``[attr='v']``,
``:nth-child(n)``, descendant and ``>`` combinators. The first match is the
first in document order; ``nth-child`` counts all element siblings.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Elements that never have content or an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Elements whose content is not page text.
NON_TEXT_TAGS = frozenset(["script", "style", "template"])


class Element:
    __slots__ = ("tag", "attrs", "classes", "children", "parent", "index")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.classes = frozenset((attrs.get("class") or "").split())
        self.children: list = []
        self.parent = parent
        self.index = 0

    def elements(self):
        """Descendant elements in document order."""
        stack = [c for c in reversed(self.children) if isinstance(c, Element)]
        while stack:
            el = stack.pop()
            yield el
            stack.extend(c for c in reversed(el.children) if isinstance(c, Element))

    def text_nodes(self) -> list[str]:
        """Descendant text nodes, each stripped, empty ones dropped."""
        out: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                s = node.strip()
                if s:
                    out.append(s)
            elif node.tag not in NON_TEXT_TAGS:
                stack.extend(reversed(node.children))
        return out

    def release(self) -> None:
        """Cut the links from descendants to their parents, so that the tree is freed with its last use.

        Otherwise the trees of many pages pile up until the cycle collector runs.
        """
        for el in self.elements():
            el.parent = None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]
        self._counts: list[int] = [0]

    def _add(self, tag: str, attrs) -> Element:
        parent = self.stack[-1]
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, parent)
        self._counts[-1] += 1
        el.index = self._counts[-1]
        parent.children.append(el)
        return el

    def handle_starttag(self, tag, attrs):
        el = self._add(tag, attrs)
        if tag not in VOID_TAGS:
            self.stack.append(el)
            self._counts.append(0)

    def handle_startendtag(self, tag, attrs):
        self._add(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                del self._counts[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


@dataclass(frozen=True)
class Compound:
    tag: str | None = None
    id: str | None = None
    classes: tuple[str, ...] = ()
    attrs: tuple[tuple[str, str], ...] = ()
    nth: int | None = None

    def matches(self, el: Element) -> bool:
        if self.tag is not None and el.tag != self.tag:
            return False
        if self.id is not None and el.attrs.get("id") != self.id:
            return False
        if self.classes and not el.classes.issuperset(self.classes):
            return False
        for name, value in self.attrs:
            if el.attrs.get(name) != value:
                return False
        return self.nth is None or el.index == self.nth


_TOKEN = re.compile(
    r"(?P<tag>^[a-zA-Z][\w-]*)|\.(?P<cls>[\w-]+)|#(?P<id>[\w-]+)"
    r"|\[(?P<attr>[\w-]+)=['\"]?(?P<val>[^'\"\]]*)['\"]?\]|:nth-child\((?P<nth>\d+)\)"
)


def _compound(text: str) -> Compound:
    tag, ident, classes, attrs, nth = None, None, [], [], None
    pos = 0
    for m in _TOKEN.finditer(text):
        if m.start() != pos:
            raise ValueError(f"unsupported selector part {text!r}")
        pos = m.end()
        if m.group("tag"):
            tag = m.group("tag").lower()
        elif m.group("cls"):
            classes.append(m.group("cls"))
        elif m.group("id"):
            ident = m.group("id")
        elif m.group("attr"):
            attrs.append((m.group("attr"), m.group("val")))
        else:
            nth = int(m.group("nth"))
    if pos != len(text):
        raise ValueError(f"unsupported selector part {text!r}")
    return Compound(tag, ident, tuple(classes), tuple(attrs), nth)


@dataclass(frozen=True)
class Selector:
    """A chain of compounds joined by descendant (' ') or child ('>') combinators."""

    steps: tuple[tuple[str, Compound], ...]

    @staticmethod
    def compile(text: str) -> Selector:
        parts = re.sub(r"\s*>\s*", " > ", text.strip()).split()
        steps, comb = [], " "
        for p in parts:
            if p == ">":
                comb = ">"
                continue
            steps.append((comb, _compound(p)))
            comb = " "
        return Selector(tuple(steps))

    def matches(self, el: Element, i: int | None = None) -> bool:
        i = len(self.steps) - 1 if i is None else i
        comb, comp = self.steps[i]
        if not comp.matches(el):
            return False
        if i == 0:
            return True
        if comb == ">":
            parent = el.parent
            return parent is not None and parent.tag != "#document" and self.matches(parent, i - 1)
        node = el.parent
        while node is not None and node.tag != "#document":
            if self.matches(node, i - 1):
                return True
            node = node.parent
        return False

    def select(self, scope: Element) -> list[Element]:
        return [el for el in scope.elements() if self.matches(el)]

    def select_one(self, scope: Element) -> Element | None:
        for el in scope.elements():
            if self.matches(el):
                return el
        return None


@dataclass
class Spec:
    """What to take from a page, or from each element of a repeated group.

    ``texts``: field -> selector, giving the first match's text nodes.
    ``attrs``: field -> (selector, attribute), the first match's attribute.
    ``all_attrs``: field -> (selector, attribute), that attribute of every match having it.
    ``groups``: field -> (selector, Spec), one nested record per match.
    """

    texts: dict[str, str] = field(default_factory=dict)
    attrs: dict[str, tuple[str, str]] = field(default_factory=dict)
    all_attrs: dict[str, tuple[str, str]] = field(default_factory=dict)
    groups: dict[str, tuple[str, Spec]] = field(default_factory=dict)

    def compiled(self) -> _CompiledSpec:
        return _CompiledSpec(self)

    def spark_type(self):
        from pyspark.sql import types as T

        fields = [T.StructField(k, T.ArrayType(T.StringType())) for k in self.texts]
        fields += [T.StructField(k, T.StringType()) for k in self.attrs]
        fields += [T.StructField(k, T.ArrayType(T.StringType())) for k in self.all_attrs]
        fields += [T.StructField(k, T.ArrayType(s.spark_type())) for k, (_, s) in self.groups.items()]
        return T.StructType(fields)


class _CompiledSpec:
    def __init__(self, spec: Spec):
        self.texts = [(k, Selector.compile(s)) for k, s in spec.texts.items()]
        self.attrs = [(k, Selector.compile(s), a) for k, (s, a) in spec.attrs.items()]
        self.all_attrs = [(k, Selector.compile(s), a) for k, (s, a) in spec.all_attrs.items()]
        self.groups = [(k, Selector.compile(s), _CompiledSpec(g)) for k, (s, g) in spec.groups.items()]

    def extract(self, scope: Element) -> dict:
        out: dict = {}
        for k, sel in self.texts:
            el = sel.select_one(scope)
            out[k] = None if el is None else el.text_nodes()
        for k, sel, a in self.attrs:
            el = sel.select_one(scope)
            out[k] = None if el is None else el.attrs.get(a)
        for k, sel, a in self.all_attrs:
            out[k] = [el.attrs[a] for el in sel.select(scope) if a in el.attrs]
        for k, sel, sub in self.groups:
            out[k] = [sub.extract(el) for el in sel.select(scope)]
        return out


def extract_page(html: str | None, spec: _CompiledSpec) -> dict | None:
    """Fields of one page by ``spec``; None for a missing page."""
    if html is None:
        return None
    root = parse(html)
    fields = spec.extract(root)
    root.release()
    return fields
