"""SQL expressions that generate candidate PII spans and extract their classifier features.

Every regex runs in linear time and constant stack space: quantifiers are possessive, and a match is attempted only
at the start of a run of matching characters.
"""

from itertools import groupby
from typing import NamedTuple

from starmart.llm.spans import fixed_width_sql, let, piece, prefix_scan_sql

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "birthdate")
CONTEXT_BEFORE, CONTEXT_AFTER = 32, 12

# English, German, French and Spanish keywords that typically precede each kind of PII.
CONTEXT_KEYWORDS = {
    "email": (
        "e-mail",
        "email",
        "mail",
        "contact",
        "write to",
        "kontakt",
        "courriel",
        "correo",
    ),
    "ip": (
        "ip",
        "ip address",
        "host",
        "client",
        "login from",
        "connected from",
        "adresse ip",
        "dirección ip",
    ),
    "card": (
        "card",
        "card number",
        "visa",
        "mastercard",
        "amex",
        "kreditkarte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "handy",
        "téléphone",
        "teléfono",
    ),
    "ssn": (
        "ssn",
        "social security",
        "tax id",
        "steuernummer",
        "sécurité sociale",
        "seguro social",
    ),
    "iban": ("iban", "account", "bank", "transfer to", "konto", "compte", "cuenta"),
    "birthdate": (
        "born",
        "birth",
        "birthday",
        "dob",
        "geboren",
        "geburtsdatum",
        "naissance",
        "née",
        "nacimiento",
    ),
}
# Preceding keywords and trailing units that suggest a number is a false positive.
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "tracking",
        "serial",
        "part",
        "item",
        "ticket",
        "isbn",
        "version",
        "build",
        "section",
    ),
    *(
        "total",
        "price",
        "published",
        "updated",
        "rechnung",
        "bestellung",
        "commande",
        "facture",
        "pedido",
        "factura",
    ),
)
UNITS = (
    "usd",
    "eur",
    "dollars",
    "euros",
    "kg",
    "km",
    "ms",
    "bytes",
    "units",
    "people",
    "views",
)

_SEPARATORS = {"plus": "+", "bracket": "(", "dash": "-", "dot": ".", "space": " "}
_DIGITS = "regexp_replace(found, '[^0-9]', '')"
_LUHN_TERMS = "(digit, i) -> int(if(i % 2 = 0, digit, translate(digit, '0123456789', '0246813579')))"
_LUHN_SUM = f"aggregate(transform(split(reverse({_DIGITS}), ''), {_LUHN_TERMS}), 0, (total, term) -> total + term)"
_IS_CARD = f"if(length({_DIGITS}) BETWEEN 12 AND 19, {_LUHN_SUM} % 10 = 0, false)"
_IS_PHONE = f"length({_DIGITS}) BETWEEN 9 AND 15"
_IS_IPV4 = (
    "forall(split(found, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))"
)
_IS_IPV6 = "size(split(found, '::')) = 2 OR size(split(found, ':')) = 8"
_IS_SSN = "NOT found RLIKE '^(000|666|9)|^....00|0000$'"
_IS_IBAN = (
    "aggregate(split(replace(concat(substring(found, 5), left(found, 4)), ' '), ''), 0, "
    "(rest, sign) -> (rest * if(sign < 'A', 10, 100) + int(conv(sign, 36, 10))) % 97) = 1"
)

_HAS_AT = "contains(whole, '@')"
_HAS_DIGIT = "whole RLIKE '[0-9]'"
_SPELLED_AT = r"(?: ?[\[(]at[\])] ?)"
_SPELLED_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_HAS_OBFUSCATED_EMAIL = r"whole RLIKE r'(?i)at[\])]|[ \[(]dot[ \])]'"


class CandidateGenerator(NamedTuple):
    """A regex whose leftmost, non-overlapping matches are candidate spans of one PII kind.

    ``worthwhile`` is a cheap SQL prefilter on the full text (``whole``), and ``valid`` validates the format of a
    match (``found``). Valid matches from a ``base`` generator are always treated as PII and bypass the classifier.
    """

    kind: str
    worthwhile: str
    pattern: str
    valid: str = "true"
    base: bool = False


GENERATORS = (
    CandidateGenerator(
        "email",
        _HAS_AT,
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        base=True,
    ),
    CandidateGenerator(
        "email", _HAS_AT, r"(?U)(?<![\w.%+-])[\w.%+-]++(?:@| @ )[\w-]++(?:\.[\w-]++)++"
    ),
    CandidateGenerator(
        "email",
        _HAS_OBFUSCATED_EMAIL,
        rf"(?iU)(?<![\w.+-])[\w.+-]++(?:{_SPELLED_AT}| at (?=[\w-]++{_SPELLED_DOT}))"
        rf"[\w-]++(?:(?:{_SPELLED_DOT}|\.)[\w-]++)++",
    ),
    CandidateGenerator(
        "ip", _HAS_DIGIT, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _IS_IPV4, base=True
    ),
    CandidateGenerator(
        "card", _HAS_DIGIT, r"[0-9](?:[ -]?[0-9]){11,}+", _IS_CARD, base=True
    ),
    CandidateGenerator(
        "phone", _HAS_DIGIT, r"\+[0-9][ ().0-9-]+[0-9]", _IS_PHONE, base=True
    ),
    CandidateGenerator(
        "card",
        _HAS_DIGIT,
        r"(?<!\d)\d{4}([ .-]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})(?!\d)",
        _IS_CARD,
    ),
    CandidateGenerator(
        "phone",
        _HAS_DIGIT,
        r"(?=[\d(+])(?<!\d)(?:0\d(?:[ .]\d\d){4}"
        r"|(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ ./-]?)?\d{3,4}[ .-]?\d{3,4})(?!\d)",
        _IS_PHONE,
    ),
    CandidateGenerator(
        "ssn", _HAS_DIGIT, r"(?<!\d)\d{3}([ -])\d\d\1\d{4}(?!\d)", _IS_SSN
    ),
    CandidateGenerator(
        "iban",
        _HAS_DIGIT,
        r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?(?!\w)",
        _IS_IBAN,
    ),
    CandidateGenerator(
        "birthdate",
        _HAS_DIGIT,
        r"(?<!\d)(?:\d\d?([./-])\d\d?\1(?:19|20)\d\d|(?:19|20)\d\d-\d\d-\d\d)(?!\d)",
    ),
    CandidateGenerator(
        "ip",
        "contains(whole, ':')",
        r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?!:?\w)",
        _IS_IPV6,
    ),
)


def _preceded_by_keyword_sql(keywords: tuple[str, ...]) -> str:
    """Build a SQL predicate that checks for a keyword before the span with no digits in between."""
    return rf"before RLIKE r'(?U)\b(?:{'|'.join(keywords)})\b\D*$'"


FEATURES = {
    **{
        f"generator_{index}": f"hit.generator = {index}"
        for index in range(len(GENERATORS))
    },
    "valid": "hit.valid",
    "length": "least(length(hit.value), 64)",
    "digits": "least(regexp_count(hit.value, '[0-9]'), 64)",
    "digit_groups": "least(regexp_count(hit.value, '[0-9]+'), 16)",
    "first_digit": "instr('0123456789', left(hit.value, 1))",
    **{
        f"has_{name}": f"contains(hit.value, '{separator}')"
        for name, separator in _SEPARATORS.items()
    },
    "glued_before": r"before RLIKE r'(?:[\w#$€/=]|\w[.,-])\z'",
    "glued_after": r"after RLIKE r'^[.,/-]?\w'",
    "own_cue": f"CASE hit.kind {' '.join(f'WHEN {kind!r} THEN {_preceded_by_keyword_sql(CONTEXT_KEYWORDS[kind])}' for kind in KINDS)} END",
    "harmless_cue": _preceded_by_keyword_sql(NON_PII_KEYWORDS),
    "unit_after": rf"after RLIKE r'^ ?(?:{'|'.join(UNITS)})\b'",
}


def candidates_sql(text_expr: str) -> str:
    """Build SQL for a text's array of candidates, each with ``kind``, ``start``, ``end``, ``base`` and ``features``."""
    groups = groupby(enumerate(GENERATORS), key=lambda item: item[1].worthwhile)
    matches = (
        f"if({prefilter}, concat({', '.join(_matches_sql(*item) for item in group)}), array())"
        for prefilter, group in groups
    )
    features = f"array({', '.join(f'int({feature})' for feature in FEATURES.values())})"
    before = piece("wide", f"greatest(hit.start - {CONTEXT_BEFORE}, 0)", "hit.start")
    after = piece("wide", "hit.end", f"hit.end + {CONTEXT_AFTER}")
    features_with_context = let(
        "before", f"lower({before})", let("after", f"lower({after})", features)
    )
    candidates = f"""transform(hits, hit -> named_struct(
        'kind', hit.kind, 'start', hit.start, 'end', hit.end,
        'base', hit.base AND hit.valid, 'features', {features_with_context}))"""
    candidates_or_empty = f"if(size(hits) = 0, array(), {let('wide', fixed_width_sql('whole'), candidates)})"
    return let(
        "whole",
        text_expr,
        let("hits", f"concat({', '.join(matches)})", candidates_or_empty),
    )


def _matches_sql(index: int, generator: CandidateGenerator) -> str:
    """Build SQL for one generator's matches. Offsets come from a prefix sum of gap and match lengths."""
    pattern = f"r'{generator.pattern}'"
    deltas = let(
        "gaps",
        f"split(whole, {pattern})",
        "transform(matches, (found, i) -> length(gaps[i]) + length(found))",
    )
    spans = f"""transform(matches, (found, i) -> named_struct(
        'generator', {index}, 'kind', '{generator.kind}', 'start', ends[i] - length(found), 'end', ends[i],
        'value', found, 'valid', {generator.valid}, 'base', {generator.base}))"""
    spans_or_empty = f"if(size(matches) = 0, array(), {let('ends', prefix_scan_sql(deltas, '{} + {}'), spans)})"
    return let("matches", f"regexp_extract_all(whole, {pattern}, 0)", spans_or_empty)
