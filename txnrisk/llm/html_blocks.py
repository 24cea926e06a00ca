"""Parse an HTML page into blocks of visible text, tolerating malformed markup."""

import html
import re
from collections import Counter
from collections.abc import Set
from typing import NamedTuple

# Block roles inferred from the enclosing markup, from weakest to strongest signal. FURNITURE means boilerplate.
UNMARKED, IN_MAIN, IN_ARTICLE, FURNITURE = range(4)

# Elements that continue a line of text. Any other element starts a new block.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr picture q "
    "rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
# Elements that structure text. Their blocks inherit the enclosing container; any other block element is a container.
PROSE_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
# Elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that are implicitly closed by the next start tag of the same name.
AUTO_CLOSING_TAGS = frozenset("a dd dt li p td th tr".split())
# Elements whose content is not rendered as text, and is skipped without parsing.
RAW_TAGS = "iframe noscript script style template textarea title".split()
# Elements, ARIA roles, and class or id words that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe".split()
)
# A class or id containing "header" denotes the site header, not an article header, if it uses only these words.
SITE_HEADER_WORDS = frozenset("global header main site top".split())
# Words indicating that a class describes an element's context or topic, as in "has-sidebar" or "tag-social".
MODIFIER_WORDS = frozenset("category has no tag with without".split())
MIN_WRAPPED_CHARS = 200

MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
        | (?P<raw>{"|".join(RAW_TAGS)})(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
        | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
        | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Used to truncate numeric character references with too many digits for a code point, and possibly for int().
OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    text: str
    path: str
    container: int
    family: int
    role: int
    is_link: bool


class _Element(NamedTuple):
    tag: str
    container: int
    family: int
    role: int
    in_link: bool
    muted: bool


def parse_blocks(page: str) -> list[Block]:
    """Return the page's blocks in order, with character references decoded and whitespace collapsed and trimmed.

    Each block also has a ``path`` (the block-level tags since the previous block), a ``container`` ID, a ``role`` and
    an ``is_link`` flag (all of its text is link text). Containers share a ``family`` ID if they are in the same
    article, or are siblings with identical tags and attributes.
    """
    parser = _BlockParser()
    blocks = parser.read(page)
    if parser.around_headline and all(block.role == FURNITURE for block in blocks):
        # A form, or a class such as "sidebar-left", that encloses the whole article is a wrapper, not boilerplate.
        unwrapped = _BlockParser(wrappers=parser.around_headline).read(page)
        if (
            sum(len(block.text) for block in unwrapped if block.role != FURNITURE)
            >= MIN_WRAPPED_CHARS
        ):
            return unwrapped
    return blocks


class _BlockParser:
    def __init__(self, wrappers: Set[int] = frozenset()):
        self._wrappers = wrappers
        self.around_headline: set[int] = set()
        self.blocks: list[Block] = []
        self._open = [_Element("", 0, 0, UNMARKED, False, False)]
        self._n_open = Counter()
        self._n_containers = 0
        self._families = {}
        self._texts = []
        self._path = []
        self._is_link = True

    def read(self, page: str) -> list[Block]:
        position = 0
        for match in MARKUP.finditer(page):
            if match.start() > position:
                self.add_text(page[position : match.start()])
            position = match.end()
            _, closing, tag, attributes = match.groups()
            if closing:
                self.close(tag.lower())
            elif tag:
                self.open(tag.lower(), attributes)
        self.add_text(page[position:])
        self.end_block()
        return self.blocks

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if element.muted:
            return
        self._texts.append(
            html.unescape(OVERLONG_REFERENCE.sub(r"&#\1", text))
            if "&" in text
            else text
        )
        self._is_link = self._is_link and (
            element.in_link or not text.strip(" \t\r\n|·•,")
        )

    def open(self, tag: str, attributes: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
            self._path.append(f"<{tag}>")
            if tag not in VOID_TAGS:
                self._leave("p")
        if tag in AUTO_CLOSING_TAGS and self._open[-1].tag == tag:
            self._leave(tag)
        if (
            tag in VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            return
        parent = self._open[-1]
        role = (
            FURNITURE
            if parent.role == FURNITURE and tag != "main"
            else _classify_element(tag, attributes, parent.role)
        )
        self._n_open[tag] += 1
        if tag in INLINE_TAGS:
            # Drop inline boilerplate, such as a hidden span, without splitting the block.
            muted = parent.muted or role == FURNITURE != parent.role
            self._open.append(
                parent._replace(
                    tag=tag, in_link=parent.in_link or tag == "a", muted=muted
                )
            )
        elif tag in PROSE_TAGS:
            self._open.append(parent._replace(tag=tag, role=role))
            if tag == "h1" and not self.around_headline:
                self.around_headline = {element.container for element in self._open}
        else:
            self._n_containers += 1
            if self._n_containers in self._wrappers:
                role = _classify_element(
                    "div" if tag == "form" else tag, "", parent.role
                )
            sibling_family = self._families.setdefault(
                (parent.container, tag, attributes), self._n_containers
            )
            family = parent.family if parent.role == IN_ARTICLE else sibling_family
            self._open.append(
                parent._replace(
                    tag=tag, role=role, container=self._n_containers, family=family
                )
            )

    def close(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
            self._path.append(f"</{tag}>")
        if tag not in INLINE_TAGS or self._open[-1].tag in INLINE_TAGS:
            self._leave(tag)

    def end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            element = self._open[-1]
            path = " ".join(self._path)
            self.blocks.append(
                Block(
                    text,
                    path,
                    element.container,
                    element.family,
                    element.role,
                    self._is_link,
                )
            )
            self._path = []
        self._texts, self._is_link = [], True

    def _leave(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        while self._n_open[tag]:
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                return


def _classify_element(tag: str, attributes: str, inherited_role: int) -> int:
    if tag == "main":
        return IN_MAIN
    # A nested article is a comment or a teaser.
    if tag in BOILERPLATE_TAGS or (tag, inherited_role) in (
        ("header", UNMARKED),
        ("article", IN_ARTICLE),
    ):
        return FURNITURE
    if attributes and tag not in ("html", "body"):
        values = {
            name.lower(): value.strip("\"'")
            for name, value in ATTRIBUTE.findall(attributes)
        }
        aria_role = values.get("role", "").lower()
        names = f"{values.get('class', '')} {values.get('id', '')}".split()
        is_hidden = "hidden" in values or "display:none" in values.get(
            "style", ""
        ).replace(" ", "")
        if (
            is_hidden
            or aria_role in BOILERPLATE_ROLES
            or any(map(_is_boilerplate_name, names))
        ):
            return FURNITURE
        inherited_role = max(
            inherited_role,
            {"article": IN_ARTICLE, "main": IN_MAIN}.get(aria_role, UNMARKED),
        )
    return IN_ARTICLE if tag == "article" else inherited_role


def _is_boilerplate_name(name: str) -> bool:
    words = {word.lower() for word in NAME_WORD.findall(name)}
    if "header" in words and words <= SITE_HEADER_WORDS:
        return True
    return bool(words & BOILERPLATE_WORDS) and not words & MODIFIER_WORDS
