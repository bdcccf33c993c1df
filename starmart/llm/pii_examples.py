"""Synthetic labelled sentences for bootstrapping a PII classifier when no annotated data is available.

All values are randomly generated from templates. Both PII and hard negatives appear with and without context
keywords, so the classifier has to weigh format against context.
"""

import json
import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from starmart.llm.pii_candidates import CONTEXT_KEYWORDS, NON_PII_KEYWORDS, KINDS, UNITS

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Template placeholders: # is a digit, % a digit from 1 to 8, & a hex digit, * a letter, ! the Luhn check digit of
# a card number, and ?? the check digits of an IBAN.
_PLACEHOLDER_CHARS = {
    "#": string.digits,
    "%": "12345678",
    "&": "0123456789abcdef",
    "*": string.ascii_lowercase,
}

# Formats that count as PII even without a context keyword.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "**** [at] ***** [dot] org",
        "***.****(at)*****.com",
        "**** at ***** dot net",
        "**ü**@****.de",
    ),
    "ip": (
        "2001:db8:&&&&:&&:&&&&:&&&:&&&&:&&&&",
        "2001:db8::&&&&:&&",
        "fe80::&&&&:&&&&:&&&:&&&&",
    ),
    "card": (
        "4### #### #### ###!",
        "5###-####-####-###!",
        "4###.####.####.###!",
        "%##############!",
    ),
    "phone": (
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "+1 (###) ###-####",
        "0% ## ## ## ##",
        "0%# #### ####",
    ),
    "ssn": ("1##-%#-###%", "5##-#%-%###"),
    "iban": (
        "DE?? #### #### #### #### ##",
        "GB??WEST##############",
        "FR?? #### #### #### #### #### ###",
    ),
    "birthdate": (),
}
# Formats that count as PII only after a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "email": (),
    "ip": (),
    "card": ("4### #### #### ####", "%###############"),
    "phone": ("%#########", "%## ### ###", "%##-####", "%#######"),
    "ssn": ("2## %# ###%",),
    "iban": ("DE## #### #### #### #### ##",),
    "birthdate": ("1%/0%/19##", "%.%.19##", "19##-0%-1%", "200#-1%-2%", "0%-2%-201#"),
}
_NON_PII_TEMPLATES = (
    *(
        "%.%.%##%.#",
        "9##.%#.###.%",
        "1#:%#:%#",
        "&&:&&:&&:&&:&&:&&",
        "19##-20##",
        "%#####",
        "978-%-####-####-#",
    ),
    *(
        "A-%##-###-####",
        "%##-###-####-B7",
        "%#.%########",
        "id=%#########",
        "%# @ %.##",
        "&&&a%#########f&&&&",
    ),
    *("%# %# % %# %# % % %# %#", "% " * 24 + "%", "%" + "#" * 20, "%" + "#" * 40),
    *("+%#.#", "+%## (%#)", "+1 " + "#" * 18),
)
_FILLER_WORDS = "the of and was here then see also with our new for der die und le la et de el los que y".split()
_CONNECTORS = (" ", ": ", " is ", " no. ", " - ")


def generate_synthetic_examples(
    spark: SparkSession, count: int = 4000, seed: int = 1
) -> DataFrame:
    """Generate ``count`` short texts labelled with their PII ``spans``."""
    rng = random.Random(seed)
    rows_json = json.dumps([_generate_example(rng) for _ in range(count)])
    return spark.range(1).select(
        inline(from_json(lit(rows_json), f"array<struct<{LABELLED_SCHEMA}>>"))
    )


def _generate_example(rng: random.Random) -> dict:
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        prefix, value, kind = _generate_mention(rng)
        text += (
            "".join(
                f"{word} "
                for word in rng.choices(_FILLER_WORDS, k=max(rng.randint(-1, 6), 0))
            )
            + prefix
        )
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += value + rng.choice((" ", " ", ", ", ". ", "\n"))
    return {"text": text, "spans": spans}


def _generate_mention(rng: random.Random) -> tuple[str, str, str | None]:
    """Return a random ``(prefix, value, kind)`` tuple. ``kind`` is None if the value is not PII."""
    kind = rng.choice(KINDS)
    connector = rng.choice(_CONNECTORS)
    roll = rng.random()
    if roll < 0.3:
        return (
            rng.choice(CONTEXT_KEYWORDS[kind]) + connector,
            _fill_template(
                rng, _UNAMBIGUOUS_TEMPLATES[kind] + _AMBIGUOUS_TEMPLATES[kind]
            ),
            kind,
        )
    if roll < 0.55 and _UNAMBIGUOUS_TEMPLATES[kind]:
        return "", _fill_template(rng, _UNAMBIGUOUS_TEMPLATES[kind]), kind
    negative_templates = _AMBIGUOUS_TEMPLATES[kind] or _NON_PII_TEMPLATES
    if roll < 0.8:
        return "", _fill_template(rng, negative_templates), None
    if roll < 0.85:
        return (
            "",
            f"{_fill_template(rng, negative_templates)} {rng.choice(UNITS)}",
            None,
        )
    no_checksum_templates = (
        _UNAMBIGUOUS_TEMPLATES[kind] if kind in ("phone", "ssn") else ()
    )
    return (
        rng.choice(NON_PII_KEYWORDS) + connector,
        _fill_template(rng, negative_templates + no_checksum_templates[1:3]),
        None,
    )


def _fill_template(rng: random.Random, templates: tuple[str, ...]) -> str:
    value = "".join(
        rng.choice(_PLACEHOLDER_CHARS.get(char, char)) for char in rng.choice(templates)
    )
    if "!" in value:
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        luhn_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
            digits[1::2]
        )
        return value.replace("!", str(-luhn_sum % 10))
    if "??" in value:
        iban_digits = "".join(
            str(int(char, 36))
            for char in (value[4:] + value[:2] + "00").replace(" ", "")
        )
        return value.replace("??", f"{98 - int(iban_digits) % 97:02}")
    return value
