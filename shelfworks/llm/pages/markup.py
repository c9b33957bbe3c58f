"""Parse an HTML page into tokens: block elements and text blocks, each with a role.

A *role* is the path of block elements from the root, each identified by its tag and first class.
Tokens in different roles are distinct, even if their content is identical.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

ROOT = 0

# As in browsers, elements nested deeper than this are treated as siblings. No text is lost.
_MAX_ROLE_DEPTH = 256

# Elements that end the current text block. All others are treated as inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p"
    " pre section select summary table tbody td tfoot th thead tr ul".split()
)
_BREAK_TAGS = frozenset({"br", "hr", "body", "head"})
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)

# End-tag patterns for elements whose content is never rendered as text.
_HIDDEN_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\s*>|\Z", re.IGNORECASE)
    for tag in "iframe noscript script style svg template textarea title".split()
}

# Start tag -> (open tags it implicitly closes, scope tags that prevent this if nested deeper).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

# Tags, and keywords in classes, ids and ARIA roles, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_ADVERT_WORDS = frozenset("ad ads advert advertisement promo sponsor sponsored".split())
_BOILERPLATE_WORDS = _ADVERT_WORDS.union(
    "banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie"
    " cookies footer header masthead menu nav navbar navigation newsletter notice pagination popup"
    " related share sidebar social subscribe widget".split()
)
# Words indicating that a class describes a layout or topic, as in "has-sidebar" and "tag-social".
_QUALIFIERS = frozenset("has no with without and tag category".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


class Role(NamedTuple):
    """A node in a page's tree. ``furniture`` is true if it or an ancestor is marked boilerplate."""

    parent: int | None
    tag: str
    furniture: bool


class Block(NamedTuple):
    """A block of text. ``prose`` is the number of its characters outside links."""

    role: int
    token: int
    text: str
    prose: int


@dataclass
class Page:
    """A parsed page: roles (parents first), element counts per role, and text blocks in order."""

    roles: dict[int, Role] = field(
        default_factory=lambda: {ROOT: Role(None, "", False)}
    )
    elements: Counter[int] = field(default_factory=lambda: Counter([ROOT]))
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse any string into page tokens, tolerating malformed HTML."""
    parser, pos = _PageParser(), 0
    while match := _MARKUP.search(html, pos):
        parser.add_text(html[pos : match.start()])
        pos = match.end()
        closing = match[1]
        tag = (match[2] or "").lower()
        attributes = match[3]
        if closing:
            parser.close(tag)
        elif tag in _HIDDEN_TAG_END_PATTERNS and not attributes.endswith("/"):
            pos = _HIDDEN_TAG_END_PATTERNS[tag].search(html, pos).end()
        elif tag:
            parser.open(tag, attributes)
    parser.add_text(html[pos:])
    parser.end_block()
    _propagate_boilerplate(parser.page.roles)
    return parser.page


def iter_path_to_root(roles: Mapping[int, Role], role: int | None) -> Iterator[int]:
    """Yield the role and its ancestors, ending with the root."""
    while role is not None:
        yield role
        role = roles[role].parent


class _PageParser:
    """Tracks open block elements and collects the text between their tags."""

    def __init__(self) -> None:
        self.page = Page()
        self._open_roles = [ROOT]
        self._depths: dict[str, list[int]] = {tag: [] for tag in _BLOCK_TAGS}
        self._parts: list[str] = []
        self._linked, self._in_link = 0, False
        # Tag of the inline ad or hidden element being skipped, once per nesting level of that tag.
        self._skipped: list[str] = []

    def add_text(self, raw: str) -> None:
        if raw and not self._skipped:
            self._parts.append(_decode_entities(raw))
            self._linked += len(self._parts[-1]) * self._in_link

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            role = self._open_roles[-1]
            prose = max(len(text) - self._linked, 0)
            self.page.blocks.append(
                Block(role, _hash_token(role, f" {text}"), text, prose)
            )
        self._parts, self._linked, self._skipped = [], 0, []

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS:
            self.end_block()
        elif tag in _BLOCK_TAGS:
            self.close("p")
            tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
            if tags_to_close and self._depth(tags_to_close) > self._depth(scope_tags):
                self._close_from(self._depth(tags_to_close))
            self._enter(tag, attributes)
        elif tag in self._skipped[:1]:
            self._skipped.append(tag)
        elif tag not in _VOID_TAGS and not self._skipped:
            self._in_link |= tag == "a" and "href" in attributes.lower()
            if attributes and _classify_element(tag, attributes)[1] & {
                "hidden",
                *_ADVERT_WORDS,
            }:
                self._skipped.append(tag)

    def close(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag in self._skipped[:1]:
            self._skipped.pop()
        elif tag in _BREAK_TAGS or tag in _BLOCK_TAGS:
            self.end_block()
            if self._depths.get(tag):
                self._close_from(self._depths[tag][-1])

    def _enter(self, tag: str, attributes: str) -> None:
        label, hints = _classify_element(tag, attributes)
        if self._depths["article"]:
            hints -= {"header"}
        parent = self._open_roles[min(len(self._open_roles), _MAX_ROLE_DEPTH) - 1]
        role = _hash_token(parent, f"{tag}.{label}.{bool(hints)}")
        self.page.roles.setdefault(role, Role(parent, tag, bool(hints)))
        self.page.elements[role] += 1
        self._depths[tag].append(len(self._open_roles))
        self._open_roles.append(role)

    def _depth(self, tags: set[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none does."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open_roles) > depth:
            self._depths[self.page.roles[self._open_roles.pop()].tag].pop()


def _classify_element(tag: str, attributes: str) -> tuple[str, set[str]]:
    """Return the first class, id or ARIA role with digits removed, and any boilerplate hints."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = [
        name for key in ("class", "id", "role") for name in values.get(key, "").split()
    ]
    hints = {tag} & _BOILERPLATE_TAGS
    for name in names:
        words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        if not words & _QUALIFIERS:
            hints |= words & _BOILERPLATE_WORDS
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        hints.add("hidden")
    return re.sub(r"\d+", "", names[0]) if names else "", hints


def _propagate_boilerplate(roles: dict[int, Role]) -> None:
    """Propagate the boilerplate flag to descendants, exempting wrappers of the page's content."""
    wrappers = set()
    for role, node in roles.items():
        if node.tag in ("main", "article", "h1"):
            path = {
                ancestor: roles[ancestor].tag
                for ancestor in iter_path_to_root(roles, role)
            }
            is_content = node.tag == "main" or {"h1", "article"} <= set(path.values())
            tags = (
                ("form", "div", "section", "article", "main")
                if is_content
                else ("form",)
            )
            wrappers |= {ancestor for ancestor, tag in path.items() if tag in tags}
    for role, node in list(roles.items())[1:]:
        is_boilerplate = node.furniture and role not in wrappers
        roles[role] = node._replace(
            furniture=is_boilerplate or roles[node.parent].furniture
        )


def _decode_entities(raw: str) -> str:
    if "&" not in raw:
        return raw
    # Truncate numeric entities: Python rejects integers with thousands of digits, and no valid code
    # point is that long.
    return unescape(re.sub(r"(?<=&#)0*([0-9]{1,8})[0-9]*", r"\1", raw))


def _hash_token(parent: int, content: str) -> int:
    """Return a 63-bit hash of the content, seeded with its parent role."""
    return xxh64_intdigest(content.encode(), parent) >> 1
