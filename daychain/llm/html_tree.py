"""A lenient HTML parser that builds a DOM tree and flags boilerplate based on markup."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT = "#text"


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Standard HTML element names, grouped by their role in the text structure.
HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
ARTICLE_TAGS = _name_set("article main")
CONTAINER_TAGS = _name_set(
    "article aside body center details div footer form header main nav section td"
)
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | _name_set(
        "address blockquote caption dd dialog dl dt fieldset figcaption figure hgroup hr legend li "
        "menu ol p pre summary table tbody tfoot th thead tr ul"
    )
)
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_CONTENT_TAGS = _name_set(
    "audio button canvas datalist dialog iframe noframes noscript object script select style svg "
    "template textarea title video"
)
_BOILERPLATE_TAGS = _name_set("aside footer form header menu nav")
# Handles omitted end tags: start tag -> (open tags it closes, tags that bound the search).
_IMPLIED_END_TAGS = {
    "li": (_name_set("li"), _name_set("menu ol ul")),
    "dd": (_name_set("dd dt"), _name_set("dl")),
    "dt": (_name_set("dd dt"), _name_set("dl")),
    "tr": (_name_set("tr"), _name_set("table")),
    "td": (_name_set("td th"), _name_set("table tr")),
    "th": (_name_set("td th"), _name_set("table tr")),
    "a": (_name_set("a"), BLOCK_TAGS),
}

# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)
_BOILERPLATE_WORDS = _name_set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe widget"
)
# Class name prefixes that describe an element's features or topic rather than its role.
_MODIFIER_WORDS = _name_set("category has no tag topic with without")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python won't parse integers with thousands of digits, so these become the equally invalid &#0.
_OVERLONG_CHAR_REF_RE = re.compile("&#[0-9]{100,}")


@dataclass(slots=True, eq=False)
class Node:
    """A DOM element or text node. For text nodes, ``block`` is the index of the enclosing block.

    ``is_furniture`` is true if the element's tag, role, class or id marks it as boilerplate.
    """

    tag: str
    parent: "Node | None" = None
    style_class: str = ""
    is_furniture: bool = False
    text: str = ""
    block: int = 0
    children: list["Node"] = field(default_factory=list)

    def subtree(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order, with no depth limit."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.children))

    def path_up(self) -> Iterator["Node"]:
        """Yield this node and its ancestors, up to the body."""
        node = self
        while node:
            yield node
            node = node.parent


def parse_body(html: str) -> Node:
    """Parse a page and return its body, excluding scripts and hidden elements."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHAR_REF_RE.sub("&#0", html))
    builder.close()
    _hoist_article_headings(builder.body)
    return builder.body


class _TreeBuilder(HTMLParser):
    """DOM builder that approximates browser error recovery for missing or unmatched tags."""

    def __init__(self) -> None:
        super().__init__()
        self.body = Node("body")
        self._open = [self.body]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _IMPLIED_END_TAGS:
            self._end_sibling(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self.handle_endtag("p")
            self._block += 1
        if tag == "br":
            self.handle_data(" ")
        attributes = {name: value or "" for name, value in attrs}
        style_class = attributes.get("class", "")
        node = Node(tag, self._open[-1], style_class, _is_boilerplate(tag, attributes))
        if not _is_invisible(tag, attributes):
            node.parent.children.append(node)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(node)

    def handle_endtag(self, tag: str) -> None:
        depth = self._innermost([tag])
        while 0 < depth < len(self._open):
            closed_tag = self._open.pop().tag
            self._depths[closed_tag].pop()
            self._block += closed_tag in BLOCK_TAGS

    def handle_data(self, data: str) -> None:
        parent = self._open[-1]
        parent.children.append(Node(TEXT, parent, text=data, block=self._block))

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![...]>`` as a comment like browsers do; the base class raises on unknown ones."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Finish parsing, discarding any truncated tag or comment at the end of the input."""
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            super().close()

    def _end_sibling(
        self, sibling_tags: frozenset[str], scope_tags: frozenset[str]
    ) -> None:
        depth = self._innermost(sibling_tags)
        if depth and depth > self._innermost(scope_tags):
            self.handle_endtag(self._open[depth].tag)

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none does."""
        return max(
            (depths[-1] for depths in map(self._depths.get, tags) if depths), default=0
        )


def _is_invisible(tag: str, attributes: dict[str, str]) -> bool:
    return (
        tag in _NON_CONTENT_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_RE.search(attributes.get("style", "")))
    )


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    if tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
        return True
    if not attributes or tag not in BLOCK_TAGS or tag in HEADING_TAGS:
        return False
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    tokenized_names = (
        [word.lower() for word in _NAME_WORD_RE.findall(name)] for name in names
    )
    return any(
        _BOILERPLATE_WORDS.intersection(words) and words[0] not in _MODIFIER_WORDS
        for words in tokenized_names
    )


def _hoist_article_headings(body: Node) -> None:
    """Replace each ``header`` in an article with its headings, dropping bylines and buttons."""
    article_nodes = set()
    for node in body.subtree():
        if node.tag in ARTICLE_TAGS or node.parent in article_nodes:
            article_nodes.add(node)
            new_children = []
            for child in node.children:
                new_children.extend(
                    _outermost_headings(child) if child.tag == "header" else [child]
                )
            for child in new_children:
                child.parent = node
            node.children = new_children


def _outermost_headings(root: Node) -> Iterator[Node]:
    stack = [root]
    while stack:
        node = stack.pop()
        if node.tag in HEADING_TAGS:
            yield node
        else:
            stack.extend(reversed(node.children))
