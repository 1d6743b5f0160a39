"""The Porter stemming algorithm, as published in 1980."""

from __future__ import annotations

from functools import lru_cache

# Suffix rules for steps 1a, 2, 3 and 4 of the paper.
_PLURAL_RULES = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
_DOUBLE_SUFFIX_RULES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
_DERIVATIONAL_RULES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_FINAL_SUFFIX_RULES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)


def _consonant_vowel_pattern(word: str) -> str:
    """Map each vowel to ``v`` and each consonant to ``c``. A y after a consonant counts as a vowel."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _is_short(word: str) -> bool:
    return (
        _measure(word) == 1
        and _consonant_vowel_pattern(word).endswith("cvc")
        and word[-1] not in "wxy"
    )


def _replace_suffix(word: str, rules: dict[str, str], min_measure: int) -> str:
    suffix = max(filter(word.endswith, rules), key=len, default=None)
    if suffix is None:
        return word
    base = word.removesuffix(suffix)
    rule_applies = _measure(base) >= min_measure and (
        suffix != "ion" or base.endswith(("s", "t"))
    )
    return base + rules[suffix] if rule_applies else word


def _strip_participle_suffix(word: str) -> str:
    if word.endswith("eed"):
        return _replace_suffix(word, {"eed": "ee"}, 1)
    base = _replace_suffix(word, {"ed": "", "ing": ""}, 0)
    if base == word or "v" not in _consonant_vowel_pattern(base):
        return word
    if base.endswith(("at", "bl", "iz")) or _is_short(base):
        return base + "e"
    ends_with_double_consonant = base.endswith(
        2 * base[-1]
    ) and _consonant_vowel_pattern(base).endswith("c")
    return base[:-1] if ends_with_double_consonant and base[-1] not in "lsz" else base


@lru_cache(maxsize=2**17)
def stem(word: str) -> str:
    """Return the stem of a lowercase word."""
    word = _strip_participle_suffix(_replace_suffix(word, _PLURAL_RULES, 0))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    for rules, min_measure in (
        (_DOUBLE_SUFFIX_RULES, 1),
        (_DERIVATIONAL_RULES, 1),
        (_FINAL_SUFFIX_RULES, 2),
    ):
        word = _replace_suffix(word, rules, min_measure)
    if not _is_short(word[:-1]):
        word = _replace_suffix(word, {"e": ""}, 1)
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word
