"""Distinguish random strings from words, identifiers and numbers where entropy fails: short or single-case strings.

A likelihood ratio test compares two models. In the random model, characters are uniform over the string's alphabet.
In the natural text model, some letters are more frequent, vowels and consonants alternate, and letter case, digits
and separators occur in runs.
"""

import math
import re

# Minimum likelihood ratio of the random model to the natural text model for a string to be classified as random.
MIN_RANDOMNESS_ODDS = 4

# Approximate grapheme frequencies in Latin-script languages, as percentages of vowels and of consonants.
_VOWEL_FREQUENCIES = {"a": 22, "e": 30, "i": 18, "o": 16, "u": 11, "y": 3}
_CONSONANT_FREQUENCIES = {
    **dict.fromkeys("nrst", 8.5),
    **dict.fromkeys("dl", 6),
    **dict.fromkeys("cmp", 4),
    **dict.fromkeys([*"bfghkvw", "ch", "st"], 2.5),
    **dict.fromkeys(["x", "z", "sch", "th", "ng", "qu"], 1.8),
    **dict.fromkeys(["j", "ck", "gh", "pf", "ph", "sh", "tz", "wh"], 1),
    "q": 0.2,
}
# Probability of a vowel after 0, 1, 2 and 3 or more consecutive consonants in a word.
_VOWEL_PROBABILITIES = (0.27, 0.55, 0.65, 0.7)

_CHAR_CLASS_SIZES = {"lower": 26, "upper": 26, "digit": 10, "separator": 3}
# Transition weights from each state to the classes above, in order. "capitals" is a run of uppercase letters.
_TRANSITION_WEIGHTS = {
    "lower": (83, 9, 2, 6),
    "upper": (70, 24, 3, 3),
    "capitals": (8, 76, 4, 12),
    "digit": (9, 9, 67, 15),
    "separator": (45, 30, 20, 5),
}
_GRAPHEME = re.compile(
    "|".join([*sorted(_CONSONANT_FREQUENCIES, key=len, reverse=True), "."]),
    re.IGNORECASE,
)
_HEXADECIMAL = re.compile("[0-9a-f]+|[0-9A-F]+")


def looks_random(string: str) -> bool:
    """Return whether a non-empty string of ASCII letters, digits and separators is likely to be random."""
    char_classes = set(map(_classify_char, string))
    alphabet_size = sum(_CHAR_CLASS_SIZES[char_class] for char_class in char_classes)
    if _HEXADECIMAL.fullmatch(string):
        alphabet_size = min(alphabet_size, 16)
    return -len(string) * math.log(alphabet_size) - _natural_text_log_prob(
        string, char_classes
    ) >= math.log(MIN_RANDOMNESS_ODDS)


def _natural_text_log_prob(string: str, char_classes: set[str]) -> float:
    """Return the string's log probability under the natural text model, restricted to ``char_classes``."""
    log_prob = 0.0
    state = "separator"
    consonant_run = 0
    for grapheme in _GRAPHEME.findall(string):
        for char_class in map(_classify_char, grapheme):
            weights = dict(
                zip(_CHAR_CLASS_SIZES, _TRANSITION_WEIGHTS[state], strict=True)
            )
            log_prob += math.log(
                weights[char_class] / sum(weights[other] for other in char_classes)
            )
            if (state, char_class) == ("lower", "upper"):
                consonant_run = 0
            state = (
                "capitals"
                if char_class == "upper" and state in ("upper", "capitals")
                else char_class
            )
        vowel_prob = _VOWEL_PROBABILITIES[
            min(consonant_run, len(_VOWEL_PROBABILITIES) - 1)
        ]
        if not grapheme.isalpha():
            prob = 1 / _CHAR_CLASS_SIZES[state]
            consonant_run = 0
        elif grapheme.lower() in _VOWEL_FREQUENCIES:
            prob = vowel_prob * _VOWEL_FREQUENCIES[grapheme.lower()] / 100
            consonant_run = 0
        else:
            prob = (1 - vowel_prob) * _CONSONANT_FREQUENCIES[grapheme.lower()] / 100
            consonant_run = consonant_run + 1
        log_prob += math.log(prob)
    return log_prob


def _classify_char(character: str) -> str:
    if character.isalpha():
        return "lower" if character.islower() else "upper"
    return "digit" if character.isdigit() else "separator"
