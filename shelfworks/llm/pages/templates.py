"""Infer a site's template and extract the text in a page's main slots.

Tokens generated by the same part of a template co-occur: their counts are equal on every page.
Tokens with the same occurrence vector therefore form an *equivalence class*. Properly nested
classes make up the template, and all other text fills its slots. See Arasu and Garcia-Molina,
"Extracting Structured Data from Web Pages" (2003).

A site may have any number of *layouts*, the sets of roles found on its pages. Each layout has its
own main role, selected from each role's content on the pages where it occurs, however few.
"""

from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from shelfworks.llm.pages.main_role import find_main_role
from shelfworks.llm.pages.markup import ROOT, Block, Page, Role, iter_path_to_root

# Identical text on fewer pages than this may be a coincidence.
MIN_PAGES_FOR_FIXED_TEXT = 4


class Token(NamedTuple):
    """An element or text that recurs on a site, with a hash of its occurrence ``vector``.

    For an element, ``role`` is its own role and ``prose`` counts the non-link characters of the
    blocks directly inside it. For a text, ``role`` is the enclosing role and ``tag`` is None.
    """

    token: int
    role: int
    parent: int | None
    tag: str | None
    furniture: bool
    vector: int
    pages: int
    uses: int
    prose: int


@dataclass(eq=False)
class EquivalenceClass:
    """A template section nested in ``outer``, with its mean count on the pages where it occurs."""

    vector: int
    outer: "EquivalenceClass | None"
    per_page: float
    roles: list[int] = field(default_factory=list)
    texts: list[Token] = field(default_factory=list)

    @property
    def is_list(self) -> bool:
        """Whether the class repeats fixed text within a page, as comments and teasers do."""
        return (
            bool(self.texts)
            and self.outer is not None
            and self.per_page > self.outer.per_page
        )


class RoleUsage(NamedTuple):
    """A role's mean element count, prose length and non-fixed prose length on pages with it."""

    per_page: float
    prose: float
    in_slots: float
    in_list: bool = False


@dataclass(frozen=True)
class Template:
    """A site's ``fixed`` texts, and ``usage`` statistics for roles that occur on multiple pages.

    ``main`` is set if a single role contains most of the site's variable text.
    """

    fixed: Collection[int] = ()
    usage: Mapping[int, RoleUsage] = field(default_factory=dict)
    main: int | None = None

    def main_text(self, page: Page) -> str:
        """Return the slot text under the main role of the page's layout, one block per line.

        If that role contains none of the page's prose, fall back to selecting a main role from the
        page's own slots.
        """
        main, fixed, list_roles = (
            self._for_layout(page) if self.usage else (ROOT, (), ())
        )
        excluded = _collect_subtrees(page.roles, list_roles)
        excluded.update(role for role, node in page.roles.items() if node.furniture)
        slots = [
            b for b in page.blocks if b.token not in fixed and b.role not in excluded
        ]
        prose, subtree = _sum_prose_by_role(slots), _collect_subtrees(
            page.roles, [main]
        )
        # The root is present in every layout, so it doesn't help locate the main text.
        if prose and (main == ROOT or subtree.isdisjoint(prose)):
            subtree = _collect_subtrees(
                page.roles, [find_main_role(page.roles, page.elements, prose)]
            )
        return "\n".join(block.text for block in slots if block.role in subtree)

    def _for_layout(self, page: Page) -> tuple[int, set[int], set[int]]:
        """Return the page's main role, and the fixed text tokens and list roles to exclude."""
        roles = page.roles
        page_prose = _sum_prose_by_role(page.blocks)
        usage = {
            role: self.usage.get(role)
            or RoleUsage(page.elements[role], page_prose[role], page_prose[role])
            for role in roles
        }
        per_page = {role: stats.per_page for role, stats in usage.items()}
        content = {
            role: stats for role, stats in usage.items() if not roles[role].furniture
        }
        prose = Counter({role: stats.prose for role, stats in content.items()})
        slot_prose = Counter({role: stats.in_slots for role, stats in content.items()})
        fixed_blocks = [block for block in page.blocks if block.token in self.fixed]

        main = (
            self.main
            if self.main in content
            else find_main_role(roles, per_page, slot_prose)
        )
        subtree = _collect_subtrees(roles, [main])
        main_slot_prose = sum(slot_prose[role] for role in subtree)
        # With little variable text, the pages duplicate one article, whose text only appears fixed.
        if (
            2 * main_slot_prose <= sum(prose[role] for role in subtree)
            or 10 * main_slot_prose <= prose.total()
        ):
            main = find_main_role(roles, per_page, prose)
            subtree = _collect_subtrees(roles, [main])
            return (
                main,
                {block.token for block in fixed_blocks if block.role not in subtree},
                set(),
            )
        list_roles = (role for role, stats in content.items() if stats.in_list)
        peripheral_roles = _find_peripheral_list_roles(
            list_roles, roles, per_page, slot_prose
        )
        return main, {block.token for block in fixed_blocks}, peripheral_roles


def deduce_template(tokens: Collection[Token], elsewhere: int = 0) -> Template:
    """Infer a site's template from its recurring tokens.

    ``elsewhere`` is the total prose length of the roles that occur on only one page.
    """
    elements = [token for token in tokens if token.tag is not None]
    roles = {
        token.role: Role(token.parent, token.tag, token.furniture) for token in elements
    }
    classes = build_equivalence_classes(tokens, roles)
    per_page = {
        role: eq_class.per_page for eq_class in classes for role in eq_class.roles
    }
    list_roles = {
        role for eq_class in classes if eq_class.is_list for role in eq_class.roles
    }
    fixed_texts = [text for eq_class in classes for text in eq_class.texts]

    prose = Counter(
        {token.role: token.prose for token in elements if not token.furniture}
    )
    slot_prose = prose.copy()
    for text in fixed_texts:
        slot_prose[text.role] -= text.prose
    main = find_main_role(roles, per_page, slot_prose)
    subtree = {role for role in roles if main in iter_path_to_root(roles, role)}
    page_counts = {token.role: token.pages for token in elements}

    # Fixed text that must co-occur with variable articles is not a duplicate article in any layout.
    main_varies = sum(2 * slot_prose[role] - prose[role] for role in subtree) > 0
    if main_varies and 10 * slot_prose.total() > prose.total():
        for role in roles.keys() - subtree:
            if page_counts[role] + page_counts[main] > page_counts[ROOT]:
                prose[role] = slot_prose[role]

    usage = {
        role: RoleUsage(
            per_page[role],
            prose[role] / count,
            slot_prose[role] / count,
            role in list_roles,
        )
        for role, count in page_counts.items()
    }
    scores = {
        role: slot_prose[role] / per_page[node.parent or ROOT]
        for role, node in roles.items()
    }
    is_dominant = (
        2 * sum(scores[role] for role in subtree) > sum(scores.values()) + elsewhere
    )
    fixed_tokens = frozenset(text.token for text in fixed_texts)
    return Template(fixed_tokens, usage, main if is_dominant and main != ROOT else None)


def build_equivalence_classes(
    tokens: Iterable[Token], roles: Mapping[int, Role]
) -> list[EquivalenceClass]:
    """Group tokens by occurrence vector into classes, each fully nested in one outer class.

    Tokens with the same vector but different outer classes match by coincidence and are not merged.
    A text token joins a class only if it is inside one of that class's elements, so a sentence
    quoted by many articles belongs to no class.
    """

    def sort_key(token: Token) -> tuple[bool, int]:
        return token.tag is None, len(list(iter_path_to_root(roles, token.role)))

    classes: dict[tuple, EquivalenceClass] = {}
    class_by_role: dict[int, EquivalenceClass] = {}
    for token in sorted(tokens, key=sort_key):
        ancestors = [
            class_by_role[role]
            for role in iter_path_to_root(roles, token.role)
            if role in class_by_role
        ]
        match = next(
            (eq_class for eq_class in ancestors if eq_class.vector == token.vector),
            None,
        )
        if token.tag is not None:
            new_class = EquivalenceClass(
                token.vector, next(iter(ancestors), None), token.uses / token.pages
            )
            class_by_role[token.role] = match or classes.setdefault(
                (new_class.vector, new_class.outer), new_class
            )
            class_by_role[token.role].roles.append(token.role)
        elif match and token.pages >= MIN_PAGES_FOR_FIXED_TEXT:
            match.texts.append(token)
    return list(classes.values())


def _sum_prose_by_role(blocks: Iterable[Block]) -> Counter[int]:
    """Return the total prose length per role, omitting roles with no prose."""
    prose: Counter[int] = Counter()
    for block in blocks:
        prose[block.role] += block.prose
    return +prose


def _find_peripheral_list_roles(
    list_roles: Iterable[int],
    roles: Mapping[int, Role],
    per_page: Mapping[int, float],
    prose: Counter,
) -> set[int]:
    """Return the list roles to exclude from the main text.

    If the longest text is inside a list, that list holds the article's sections, so no roles are
    excluded.
    """
    candidates = set(list_roles)
    longest = max(
        prose, key=lambda r: (prose[r] / per_page[roles[r].parent or ROOT], r)
    )
    return (
        set()
        if candidates.intersection(iter_path_to_root(roles, longest))
        else candidates
    )


def _collect_subtrees(roles: Mapping[int, Role], roots: Iterable[int]) -> set[int]:
    """Return ``roots`` and all their descendants. ``roles`` must list parents first."""
    subtree_roles = set(roots)
    for role, node in roles.items():
        if node.parent in subtree_roles:
            subtree_roles.add(role)
    return subtree_roles
