"""Single-pass HTML parser that splits a page into text blocks and tolerates any malformed input."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# HTML tags grouped by their effect on text flow.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
STYLING_TAGS = frozenset("b big em font i s small strike strong tt u".split())
INLINE_TAGS = frozenset(
    "a abbr acronym bdi bdo cite code data del dfn ins kbd mark nobr picture q ruby samp span sub sup time var".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}

# Tags, and keywords in id, class and role attributes, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar search
    header masthead footer contentinfo copyright sidebar aside complementary widget related recommended
    cookie cookies consent gdpr notice alert dialog modal popup newsletter subscribe signup login
    share sharing social comment comments reply replies discussion""".split()
)

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</(?P=raw)\s*+>|\Z)
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Modifier classes such as `has-comments` or `tag-ads` describe an element but do not identify its role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{20,};?")


@dataclass(eq=False)
class Element:
    """An HTML element, with flags derived from its markup that classify its text."""

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    is_furniture: bool = False
    is_content: bool = False
    is_link: bool = False
    is_hidden: bool = False


@dataclass
class Block:
    """The text between two block boundaries, with its link density and containing element."""

    text: str
    link_density: float
    element: Element


def parse_blocks(page: str) -> tuple[list[Block], list[Element]]:
    """Return the visible blocks and all elements of `page` in document order. The first element is the root."""
    parser, position = _BlockParser(), 0
    for markup in _MARKUP.finditer(page):
        parser.add_text(page[position : markup.start()])
        position = markup.end()
        if markup["slash"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"])
    parser.add_text(page[position:])
    parser.end_block()
    return parser.blocks, parser.elements


class _BlockParser:
    def __init__(self):
        self.blocks, self.elements = [], [Element("body")]
        self._current, self._open_blocks, self._n_open = (
            self.elements[0],
            [self.elements[0]],
            Counter(),
        )
        self._pieces = []
        self._n_linked = 0
        self._follows_break = False

    def add_text(self, text: str) -> None:
        if text and not self._current.is_hidden:
            text = html.unescape(_OVERLONG_REFERENCE.sub("�", text))
            self._pieces.append(text)
            self._n_linked += len("".join(text.split())) if self._current.is_link else 0
            self._follows_break &= text.isspace()

    def end_block(self) -> None:
        if words := "".join(self._pieces).split():
            self.blocks.append(
                Block(
                    " ".join(words),
                    self._n_linked / sum(map(len, words)),
                    self._open_blocks[-1],
                )
            )
        self._pieces, self._n_linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "hr" or tag == "br" and self._follows_break:
            self.end_block()
        elif tag == "br":
            self.add_text(" ")
            self._follows_break = True
        if tag in VOID_TAGS or tag in STYLING_TAGS or tag in ("html", "head", "body"):
            return
        is_block = (
            tag not in INLINE_TAGS
            and tag not in IGNORED_TAGS
            and not self._is_in_unread()
        )
        if is_block:
            self.end_block()
            while (
                (last := self._open_blocks[-1].tag) == "p"
                or last == tag == "tr"
                or tag in IMPLICITLY_CLOSED_BY.get(last, ())
            ):
                self.close(last)
        self._current = _build_element(tag, attributes, self._current, is_block)
        self.elements.append(self._current)
        self._n_open[tag] += 1
        if is_block:
            self._open_blocks.append(self._current)
        if attributes == "/" or attributes.endswith((" /", '"/', "'/")):
            self.close(tag)

    def close(self, tag: str) -> None:
        """Close the innermost open `tag` and any unclosed descendants. Unmatched end tags are ignored."""
        while self._n_open[tag]:
            closed, self._current = self._current, self._current.parent
            self._n_open[closed.tag] -= 1
            if closed is self._open_blocks[-1]:
                self.end_block()
                self._open_blocks.pop()
            if closed.tag == tag:
                return

    def _is_in_unread(self) -> bool:
        return self._current.is_hidden and any(
            self._n_open[tag] for tag in IGNORED_TAGS
        )


def _build_element(
    tag: str, attribute_text: str, parent: Element, is_block: bool
) -> Element:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    classes = attributes.get("class", "")
    role = attributes.get("role", "")
    keywords = _NAME_WORD.findall(
        _MODIFIER_CLASS.sub("", f"{classes} {role} {attributes.get('id', '')}")
    )
    is_boilerplate = tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(
        map(str.lower, keywords)
    )
    is_hidden = (
        tag in IGNORED_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )
    return Element(
        tag,
        parent,
        classes,
        is_boilerplate,
        is_content=bool({tag, role} & {"article", "main"})
        or attributes.get("itemprop") == "articleBody",
        is_link=parent.is_link or tag == "a" and "href" in attributes,
        is_hidden=parent.is_hidden or is_hidden or is_boilerplate and not is_block,
    )
