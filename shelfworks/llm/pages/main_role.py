"""Select the slots that hold the main text of a template or a single page."""

from collections import Counter
from collections.abc import Mapping
from itertools import takewhile

from shelfworks.llm.pages.markup import ROOT, Role, iter_path_to_root

# Elements that only ever hold part of a text. Their prose is attributed to the enclosing container.
_TEXT_BLOCK_TAGS = frozenset(
    "blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)


def find_main_role(
    roles: Mapping[int, Role], per_page: Mapping[int, float], prose: Counter[int]
) -> int:
    """Return the role that occurs once per page and contains the longest contiguous text.

    Lists of comments or teasers may have more text in total, but only through repetition. The best
    candidate is expanded to its enclosing article, or else to enclosing text and a nearby headline.
    """
    scores: Counter[int] = Counter()
    for role, char_count in prose.items():
        container = next(
            ancestor
            for ancestor in iter_path_to_root(roles, role)
            if roles[ancestor].tag not in _TEXT_BLOCK_TAGS
        )
        scores[container] += char_count / per_page[container]

    def find_unique_article(role: int) -> int | None:
        path = iter_path_to_root(roles, role)
        return next(
            (r for r in path if roles[r].tag == "article" and per_page[r] == 1), None
        )

    def sort_key(role: int) -> tuple:
        return find_unique_article(role) is not None, scores[role], role

    best = max(
        (role for role in scores if scores[role] > 0), key=sort_key, default=ROOT
    )
    if (article := find_unique_article(best)) is not None:
        return article
    *_, best = takewhile(
        lambda role: 5 * scores[role] >= scores[best], iter_path_to_root(roles, best)
    )
    unique_role = next(
        role for role in iter_path_to_root(roles, best) if per_page[role] == 1
    )
    return _expand_to_headline(roles, unique_role, prose)


def _expand_to_headline(
    roles: Mapping[int, Role], main: int, prose: Counter[int]
) -> int:
    """Expand ``main`` to the nearest ancestor with a headline, if that adds little other text."""
    subtree_prose: Counter[int] = Counter()
    headline_ancestors = set()
    for role, char_count in (+prose).items():
        for ancestor in iter_path_to_root(roles, role):
            if roles[role].tag == "h1":
                headline_ancestors.add(ancestor)
            else:
                subtree_prose[ancestor] += char_count
    nearest = next(
        (role for role in iter_path_to_root(roles, main) if role in headline_ancestors),
        main,
    )
    return nearest if subtree_prose[nearest] <= 1.1 * subtree_prose[main] else main
