"""PII recognizers: the regex pattern, validator and context keywords for each entity type.

The patterns run in linear time and constant stack space. Repeated groups are possessive, and a
lookbehind prevents a failed match from being retried at each of its characters.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column

from shelfworks.llm.pii import validators


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one type of PII.

    ``pattern`` finds candidate spans, ``check`` validates them, and valid spans get the base
    ``score``. Nearby ``context`` keywords boost it. ``sign`` is a prefilter regex: texts that don't
    match it are skipped.
    """

    kind: str
    pattern: str
    sign: str
    score: float
    context: str
    check: Callable[[Column], Column] | None = None


# Keywords suggesting that a number is a non-personal identifier, such as a product or order number.
NON_PII_CONTEXT = (
    "isbn|ean|sku|order|invoice|serial|version|build|release|tracking|part"
)

_PHONE_CONTEXT = (
    "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|tél|teléfono|móvil"
)
_CARD_CONTEXT = "card|visa|mastercard|amex|credit|debit|karte|kreditkarte|carte|tarjeta"

# These score high enough to pass the default threshold in any context.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        sign="@",
        score=0.9,
        context="email|mail|contact|write|kontakt|courriel|correo",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        sign="[0-9]",
        score=0.8,
        context="ip|address|host|client|login|adresse|dirección",
        check=validators.is_ipv4,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        sign="[0-9]",
        score=0.8,
        context=_CARD_CONTEXT,
        check=validators.is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        sign="[0-9]",
        score=0.8,
        context=_PHONE_CONTEXT,
        check=validators.is_phone_number,
    ),
)

# Recognizers with a base score below the threshold only report matches near a context keyword.
ADDITIONAL_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
        r"(?<! [A-Z]{3,4})\b",
        sign="[0-9]",
        score=0.9,
        context="iban|account|bank|konto|compte|cuenta",
        check=validators.is_iban,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])",
        sign="[0-9]",
        score=0.7,
        context="ip|ipv6|address|host|client|login",
        check=validators.is_ipv6,
    ),
    # A card number adjacent to other digits, such as its expiry date or a second card number.
    Recognizer(
        "embedded_card",
        r"(?<![0-9])[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?= [0-9])"
        r"|(?<=[0-9] )[2-6][0-9]{15}(?![0-9])",
        sign="[0-9]",
        score=0.6,
        context=_CARD_CONTEXT,
        check=validators.is_card_number,
    ),
    # A phone number followed by another number, where the combined match is too long to be valid.
    Recognizer(
        "embedded_phone",
        r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{3,4}){2}(?=[ .]++[0-9][0-9 .-]{4})",
        sign="[0-9]",
        score=0.6,
        context=_PHONE_CONTEXT,
        check=validators.is_phone_number,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        sign="[0-9]",
        score=0.4,
        context="ssn|social security|taxpayer",
        check=validators.is_social_security_number,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+(])(?<![0-9)][ .-])\(?[0-9]{2,5}+\)?(?:[ .-]?[0-9]++)++",
        sign="[0-9]",
        score=0.3,
        context=_PHONE_CONTEXT,
        check=validators.is_phone_number,
    ),
)

RECOGNIZERS = (*HIGH_CONFIDENCE_RECOGNIZERS, *ADDITIONAL_RECOGNIZERS)
