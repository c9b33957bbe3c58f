"""Voters: labelling functions that flag potentially toxic text and otherwise abstain."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from shelfworks.llm.batches import Fields, map_text_batches
from shelfworks.llm.toxicity.terms import compute_term_counts

# Every vote combination is counted, so this bounds the data collected for the label model.
MAX_VOTERS = 20

# Common abusive words. An entry ending in * matches both as a whole word and as a stem.
LEXICONS = {
    "name_calling": "idiot* moron* imbecil* cretin loser* jerk fool clown dumbass halfwit nitwit",
    "belittling": "stupid dumb pathetic worthless useless brainless ignorant incompetent ugly",
    "disgust": "disgusting scum* trash garbage filth filthy vermin vile repulsive parasite",
    "profanity": "fuck* shit* bitch* bastard* asshole* bullshit crap piss prick wanker",
    "other_languages": (
        "dummkopf trottel arschloch abschaum vollidiot connard* crétin abruti salaud ordure"
        " imbécil* estúpid* gilipollas pendejo cabrón escoria"
    ),
}

# Abusive phrases, as case-insensitive RE2 patterns.
PATTERNS = {
    "direct_insult": (
        r"\byou(?:'re| are)?(?: such| so)?(?: an?)? (?:idiot|moron|loser|stupid|pathetic|worthless)"
    ),
    "threat": r"\b(?:i will|i'll|gonna|going to) (?:kill|hurt|beat|destroy) you\b",
    "ill_wish": r"\b(?:kill yourself|go die|drop dead|go to hell|shut up|nobody likes you)\b",
    "masked_profanity": r"\b(?:f[*#@]{1,2}c?k|sh[*!1]t|b[*!1]tch|a[*$]{2}hole|id[1!][o0]t)",
}


@dataclass(frozen=True)
class Voters:
    """Term lexicons and regular expressions, keyed by voter name."""

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    def __post_init__(self) -> None:
        if len(self.names) > MAX_VOTERS:
            raise ValueError(f"There can be {MAX_VOTERS} voters, not {len(self.names)}")

    @property
    def names(self) -> list[str]:
        """The voter names, in bitmask order."""
        return [*self.lexicons, *self.patterns]

    def votes(self, text: Column) -> Column:
        """Return a bitmask of the voters that fire on ``text``."""
        mask_by_term: dict[str, int] = {}
        for voter, lexicon in enumerate(self.lexicons.values()):
            mask_by_term |= {
                term: mask_by_term.get(term, 0) | 1 << voter for term in lexicon
            }
        vocabulary = pa.array(mask_by_term, pa.string())
        term_masks = np.array(list(mask_by_term.values()), np.int64)
        patterns = list(enumerate(self.patterns.values(), start=len(self.lexicons)))
        combined_pattern = "|".join(f"(?:{pattern})" for _, pattern in patterns)

        def compute_votes(texts: pa.Array) -> Fields:
            votes = np.zeros(len(texts), np.int64)
            _, text_indices, term_ids, _ = compute_term_counts(texts, vocabulary)
            np.bitwise_or.at(votes, text_indices, term_masks[term_ids])
            candidates = _find_matching_indices(texts, combined_pattern)
            for voter, pattern in patterns:
                votes[
                    candidates[_find_matching_indices(texts.take(candidates), pattern)]
                ] |= (1 << voter)
            return {"votes": votes}

        return map_text_batches(text, compute_votes, "votes bigint")["votes"]


def _parse_lexicon(lexicon: str) -> list[str]:
    return sorted({*lexicon.split(), *lexicon.replace("*", "").split()})


def _find_matching_indices(texts: pa.Array, pattern: str) -> np.ndarray:
    return np.flatnonzero(pc.match_substring_regex(texts, pattern, ignore_case=True))


DEFAULT_VOTERS = Voters(
    {name: _parse_lexicon(lexicon) for name, lexicon in LEXICONS.items()}, PATTERNS
)
