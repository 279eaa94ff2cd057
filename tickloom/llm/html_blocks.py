"""Parse HTML, including malformed markup, into text blocks with features for classification."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto
from html import unescape
from typing import NamedTuple


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML elements grouped by parsing and rendering behavior.
HEADINGS = _word_set("h1 h2 h3 h4 h5 h6")
BLOCK_TAGS = HEADINGS | _word_set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul"""
)
VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = _word_set(
    "iframe noembed noframes noscript script style textarea title"
)
NON_TEXT_TAGS = _word_set(
    "audio button canvas datalist object select svg template video"
)
CONTAINER_TAGS = _word_set("article aside body div footer form header main nav section")
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "p": BLOCK_TAGS} | dict.fromkeys(
    HEADINGS, HEADINGS | {"p"}
)

# Boilerplate indicators: tags, ARIA roles, and words in class names and IDs.
BOILERPLATE_TAGS = _word_set("aside dialog footer menu nav")
BOILERPLATE_ROLES = _word_set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)
HEADER_WORDS = _word_set("header masthead")
BOILERPLATE_WORDS = _word_set(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist
    comments consent cookie cookies copyright disqus foot footer gdpr menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related replies reply respond share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget"""
)
# A class that starts with one of these describes the content, as in "has-sidebar" or "tag-cookies".
MODIFIER_WORDS = _word_set("category has is no tag with without")
# Matches comment section headings in English, German, French and Spanish.
COMMENTS_HEADING = re.compile(
    r"[\W\d]*(readers?'? |leave an? )?(comments?|repl(y|ies)|responses|kommentare?|commentaires?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class PageRegion(Enum):
    """The page region containing a block, as inferred from the markup."""

    PLAIN = auto()
    ARTICLE = auto()
    ARTICLE_HEADER = auto()
    FORM = auto()
    FURNITURE = auto()
    UNSHOWN = auto()


class Block(NamedTuple):
    """A text block. `container` is the index of the nearest enclosing container, and `tag` is the block's own tag."""

    text: str
    link_density: float
    zone: PageRegion
    container: int
    tag: str


@dataclass(slots=True)
class _Element:
    tag: str
    block_tag: str
    zone: PageRegion
    container: int
    in_link: bool
    blocks_before: int = 0


def extract_blocks(html: str) -> list[Block]:
    """Return the page's visible blocks in order, with character references decoded and whitespace collapsed.

    A block ends at a block-level tag or at two consecutive line breaks. Runs in time linear in the page length.
    """
    parser, position = _BlockParser(), 0
    while markup := _MARKUP.search(html, position):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        closing_slash, name, attribute_text = markup.groups()
        if not name:
            continue
        tag = name.lower()
        if closing_slash:
            parser.close(tag)
        elif tag not in RAW_TEXT_TAGS:
            parser.open(tag, attribute_text)
        elif not attribute_text.endswith("/"):
            end_tag = _RAW_TEXT_ENDS[tag].search(html, position)
            position = end_tag.end() if end_tag else len(html)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._stack = [_Element("", "", PageRegion.PLAIN, 0, False)]
        self._open: Counter[str] = Counter()
        self._containers = [self._stack[0]]
        self._parts: list[str] = []
        self._chars = self._link_chars = 0
        self._home = self._stack[0]
        self._after_break = False

    def add_text(self, raw: str) -> None:
        element = self._stack[-1]
        if not raw or element.zone is PageRegion.UNSHOWN:
            return
        text = unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
        self._parts.append(text)
        if n_chars := len(text.strip()):
            self._chars += n_chars
            self._link_chars += n_chars * element.in_link
            self._home, self._after_break = element, False

    def end_block(self) -> None:
        if self._chars:
            text = " ".join("".join(self._parts).split())
            parent = self._home
            self.blocks.append(
                Block(
                    text,
                    self._link_chars / self._chars,
                    parent.zone,
                    parent.container,
                    parent.block_tag,
                )
            )
            if (
                parent.block_tag in HEADINGS
                and parent.block_tag != "h1"
                and COMMENTS_HEADING.fullmatch(text)
            ):
                self._mark_comments(self._containers[parent.container])
        self._parts, self._chars, self._link_chars = [], 0, 0

    def open(self, tag: str, attribute_text: str) -> None:
        while tag in IMPLICITLY_CLOSED_BY.get(self._stack[-1].block_tag, ()):
            self.close(self._stack[-1].block_tag)
        if tag == "a" and self._stack[-1].tag == "a":
            self.close(tag)
        parent = self._stack[-1]
        if parent.zone is not PageRegion.UNSHOWN:
            if tag in BLOCK_TAGS or tag == "br" and self._after_break:
                self.end_block()
            elif tag == "br":
                self._parts.append(" ")
                self._after_break = True
        if tag in VOID_TAGS or attribute_text.endswith("/") and tag != "a":
            return

        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attribute_text)
        }
        if tag in ("h1", "article"):
            self._release_form()
        if (
            tag == "h1"
            and self._open["article"] == 1
            and not any(self._open[name] for name in BOILERPLATE_TAGS)
        ):
            self._release_article()
        element = _Element(
            tag,
            tag if tag in BLOCK_TAGS else parent.block_tag,
            _classify_region(tag, attributes, parent.zone),
            len(self._containers) if tag in CONTAINER_TAGS else parent.container,
            parent.in_link or tag == "a" and "href" in attributes,
            len(self.blocks),
        )
        if tag in CONTAINER_TAGS:
            self._containers.append(element)
        self._stack.append(element)
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost element with this tag, along with any unclosed descendants."""
        if self._open[tag]:
            while (closed_tag := self._stack.pop().tag) != tag:
                self._open[closed_tag] -= 1
            self._open[tag] -= 1
        if tag in BLOCK_TAGS and self._stack[-1].zone is not PageRegion.UNSHOWN:
            self.end_block()

    def _release_form(self) -> None:
        """Reclassify a form around the headline or article as plain content, since some frameworks wrap pages in one."""
        for element in reversed(self._stack):
            if element.zone is not PageRegion.FORM:
                return
            element.zone = PageRegion.PLAIN

    def _release_article(self) -> None:
        """Reclassify the article containing the headline as content.

        This overrides boilerplate class names or IDs on the article or on a wrapper such as "content-sidebar".
        """
        for element in reversed(self._stack):
            if element.zone is not PageRegion.FURNITURE:
                return
            element.zone = (
                PageRegion.ARTICLE_HEADER
                if element.tag == "header"
                else PageRegion.ARTICLE
            )
            if element.tag == "article":
                return

    def _mark_comments(self, container: _Element) -> None:
        """Mark the container as boilerplate if it starts with the comment section heading just parsed."""
        if container.blocks_before == len(self.blocks) - 1 > 0:
            container.zone = PageRegion.FURNITURE
            self.blocks[-1] = self.blocks[-1]._replace(zone=PageRegion.FURNITURE)


def _classify_region(
    tag: str, attributes: dict[str, str], parent_region: PageRegion
) -> PageRegion:
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style", "")
    )
    if (
        parent_region is PageRegion.UNSHOWN
        or tag in NON_TEXT_TAGS
        or is_hidden
        and tag not in ("html", "body")
    ):
        return PageRegion.UNSHOWN
    role = attributes.get("role", "").lower()
    if tag == "main" or role == "main" or attributes.get("itemprop") == "articleBody":
        return PageRegion.ARTICLE
    if parent_region is PageRegion.FURNITURE or tag in ("html", "body"):
        return parent_region
    words = (
        _tokenize_names(f"{attributes.get('class', '')} {attributes.get('id', '')}")
        if attributes
        else set()
    )
    if (
        tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or words & BOILERPLATE_WORDS
    ):
        return PageRegion.FURNITURE if tag in BLOCK_TAGS else PageRegion.UNSHOWN
    if tag in HEADINGS and parent_region in (
        PageRegion.ARTICLE,
        PageRegion.ARTICLE_HEADER,
    ):
        return PageRegion.ARTICLE
    if tag == "header" or words & HEADER_WORDS and tag in BLOCK_TAGS:
        return (
            PageRegion.ARTICLE_HEADER
            if parent_region in (PageRegion.ARTICLE, PageRegion.ARTICLE_HEADER)
            else PageRegion.FURNITURE
        )
    return {"article": PageRegion.ARTICLE, "form": PageRegion.FORM}.get(
        tag, parent_region
    )


def _tokenize_names(names: str) -> set[str]:
    tokenized = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names.split()
    )
    return {
        word
        for words in tokenized
        if not MODIFIER_WORDS.intersection(words[:-1])
        for word in words
    }
