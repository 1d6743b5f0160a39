"""PII candidate generation and feature extraction using only built-in DataFrame functions."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockpot.llm.expressions import let, prefix_scan

_CONTEXT_CHARS = 32

# Keywords that indicate the type of a nearby value, in English, German, French and Spanish.
_CONTEXT_KEYWORDS = {
    "contact": (
        "call|ring|dial|text|phone|telephone|tel|mobile|cell|landline|fax|whatsapp|contact|reach|write|e?-?mail|"
        r"telefon\p{L}*|handy|(an)?rufen?|téléphone|portable|appele[rz]|teléfono|móvil|llam[ae]r?|correo"
    ),
    "identity": "ssn|social security|tax id|passport|steuernummer|sécurité sociale|seguridad social",
    "payment": r"card|visa|mastercard|account|acct|iban|bank|konto\p{L}*|\p{L}*karte|carte|compte|tarjeta|cuenta",
    "birth": r"born|birth\p{L}*|d\.?o\.?b|geboren|geburts\p{L}+|naissance|née?|nacimiento|nacid[oa]|naci[oó]",
    "secret": (
        "pass(word|wd|phrase|code)|pwd?|secret|token|key|apikey|bearer|passwort|kennwort|mot de passe|contraseña|clave"
    ),
    "person": (
        "mrs?|ms|mx|dr|prof|dear|name[ds]?|ask|thanks?|regards|sincerely|signed|sa(id|ys)|wrote|told|lives|patient|"
        "colleague|friend|neighbou?r|partner|wife|husband|mother|father|son|daughter|sister|brother|herr|frau|heiße|"
        "kolleg(e|in)|sagte?|mme|monsieur|madame|appelle|sra?|señora?|llamo"
    ),
    "network": "ip|host|server|client|address",
    "thing": "file|product|project|brand|company|common|scientific|species|model|place|city|title|domain",
    "harmless": (
        "order|invoice|tracking|serial|isbn|sku|part|ticket|version|build|commit|checksum|sha|md5|timestamp|total|"
        "published|updated|years?|bestellung|commande|pedido"
    ),
}
# The keyword group that counts as supporting evidence for each candidate kind.
_KEYWORD_GROUP_BY_KIND = {
    "mailbox": "contact",
    "host": "network",
    "account": "payment",
    "telephone": "contact",
    "iban": "payment",
    "ssn": "identity",
    "birthdate": "birth",
    "secret": "secret",
    "key": "secret",
    "address": "network",
    "name": "person",
}
# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
    Adam Alejandro Alex Alexander Alice Amanda Amy Ana Andrea Andreas Andrew Angela Anna Anne Anthony Antonio Barbara
    Ben Brian Camille Carlos Carmen Carol Catherine Charles Charlotte Chris Christian Christine Christopher Claire
    Claudia Daniel David Diego Edward Elena Elizabeth Emily Emma Eric Eva Felix Fernando Francisco François Frank George
    Hannah Hans Helen Henry Isabel Isabelle Jack Jacques James Jane Jason Javier Jean Jennifer Jessica John Jorge Jose
    José Joseph Juan Julia Julie Jürgen Karen Karl Kevin Klaus Laura Linda Lisa Louis Lucas Lucía Luis Manuel Margaret
    Maria María Marie Mark Martin Mary Matthew Max Michael Michel Michelle Miguel Monika Nancy Nathalie Nicolas Nicole
    Oliver Olivia Pablo Patricia Patrick Paul Pedro Peter Petra Philippe Pierre Rachel Rebecca Richard Robert Rosa
    Sabine Samuel Sandra Sara Sarah Simon Sofia Sophie Stefan Stephen Steven Susan Thomas Tom Ursula William Wolfgang
""".split()
# Month name prefixes in the same languages.
_MONTH_PATTERN = "jan|ene|f[eé][bv]|m[aä]r|a[pvb]r|ma[iy]|ju[nil]|aug|ao[uû]|ago|sep|o[ck]t|nov|d[eéi][cz]"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Return whether a string of digits passes the Luhn checksum."""
    weighted = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, index: (F.ascii(digit) - 48) * (index % 2 + 1),
    )
    digit_sums = F.transform(
        weighted, lambda term: F.when(term > 9, term - 9).otherwise(term)
    )
    return F.aggregate(digit_sums, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def is_iban(value: Column) -> Column:
    """Return whether a string of uppercase letters and digits passes the ISO 13616 mod-97 check."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        return (
            F.when(code >= 65, remainder * 100 + code - 55).otherwise(
                remainder * 10 + code - 48
            )
            % 97
        )

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_valid_card(value: Column) -> Column:
    return let(
        _extract_digits(value),
        lambda digits: F.length(digits).between(13, 19) & passes_luhn(digits),
    )


def _is_valid_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_valid_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _matches(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


class CandidateGenerator(NamedTuple):
    """A regex rule that extracts matches of ``pattern`` as candidates and validates their format with ``is_valid``.

    ``signs`` is a prefilter: only texts containing one of these substrings are searched. Patterns use possessive
    quantifiers and match only from the start of a character run, so they take linear time and avoid stack overflows.
    """

    kind: str
    pattern: str
    signs: tuple[str, ...]
    is_valid: Callable[[Column], Column]


_DIGIT_CHARS = tuple("0123456789")
_DAY = r"[0-9]{1,2}(?:st|nd|rd|th|er|\.)?"
_MONTH = rf"(?iu:{_MONTH_PATTERN})\p{{L}}{{0,7}}+\.?"
_EMAIL_LOCAL_CHAR_PATTERN = "[A-Za-z0-9._%+-]"
_PROPER_NOUN_PATTERN = r"(?:\p{Lu}')?\p{Lu}\p{Ll}\p{L}*+(?:-\p{Lu}\p{Ll}++)?"
_NAME_CONTINUATION_PATTERN = rf" (?:\p{{Lu}}\. )?{_PROPER_NOUN_PATTERN}"
# A single-word name is matched only after one of these prefixes.
_NAME_PREFIXES = (
    "Mr. ",
    "Mrs. ",
    "Ms. ",
    "Mx. ",
    "Dr. ",
    "Prof. ",
    "Herr ",
    "Frau ",
    "Mme ",
    "Sr. ",
    "Sra. ",
    "Dear ",
    "name is ",
    "name: ",
    "Name: ",
)
_NAME_PREFIX_PATTERN = "|".join(map(re.escape, _NAME_PREFIXES))
_HONORIFIC_PATTERN = "Mrs?|Ms|Mx|Dr|Prof|Sra?"
# Words that are often capitalized before a name but are not part of it: sentence starters and person keywords.
_SENTENCE_STARTER_PATTERN = (
    "the|an|my|our|his|her|their|in|at|on|by|to|for|from|with|and|but|if|when|then|today|yesterday|hi|hello|call|"
    f"contact|der|die|das|[ms]?eine?|{_CONTEXT_KEYWORDS['person']}"
)
# Titles, generic salutations, and words that indicate a place, organization or other non-person entity.
_NON_NAME_PATTERN = (
    "Mr|Ms|Mx|Dr|Prof|Sir|Madam|Colleague|Customer|Friend|Reader|Team|User|Street|Road|Avenue|Square|Bridge|River|Lake|"
    "Park|Island|City|Station|Airport|University|College|School|Hospital|Museum|Church|Hotel|Bank|Company|Inc|Ltd|"
    "Group|Foundation|Institute|Licen[cs]e|Award|Prize|Act|Day"
)
# Street addresses with a house number, in English, French, German and Spanish formats.
_STREET_PATTERNS = (
    rf"[0-9]{{1,5}} (?:{_PROPER_NOUN_PATTERN} ){{1,3}}(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Way|Court|Place)",
    rf"[0-9]{{1,4}},? (?:rue|avenue|boulevard|chemin)(?: des?| du| la){{0,2}}(?: {_PROPER_NOUN_PATTERN}){{1,3}}",
    r"\p{Lu}[\p{L}-]{1,40}(?i:straße|strasse|str\.|weg|gasse|platz|allee) [0-9]{1,4}[a-z]?",
    rf"(?:Calle|Avenida|Plaza|Paseo)(?: del?| l[ao]s?){{0,2}}(?: {_PROPER_NOUN_PATTERN}){{1,3}},? [0-9]{{1,4}}",
)

# Valid matches from these generators bypass the model and are always treated as PII.
BASE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR_PATTERN})){_EMAIL_LOCAL_CHAR_PATTERN}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ("@",),
        _matches("@"),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _DIGIT_CHARS,
        _is_valid_ip,
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _DIGIT_CHARS, _is_valid_card),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", ("+",), _is_valid_phone),
)
# High-recall generators that rely on the model to filter out false positives.
EXTENDED_GENERATORS = (
    CandidateGenerator(
        "mailbox",
        r"(?i)(?<![\w.+-])[\w.+-]++(?: at | ?[\[(]at[\])] ?)[\w-]++(?:(?: dot | ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        ("dot", "DOT", "at]", "at)", "AT]", "AT)"),
        _matches(r"(?i)[\[(]at[\])]|\bdot\b\W*(com|org|net|edu|io|de|fr|es|uk)$"),
    ),
    CandidateGenerator(
        "host",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        (":",),
        _matches(r"^\w{4}:(.*:)?:\w|^(\w+:){7}"),
    ),
    CandidateGenerator(
        "account",
        r"(?<![0-9])(?:[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{8,19}+)(?![0-9])",
        _DIGIT_CHARS,
        _is_valid_card,
    ),
    CandidateGenerator(
        "telephone",
        r"(?<![0-9])(?:\+[0-9]{1,3} ?)?(?:\([0-9]{2,5}\)|[0-9]{2,5})[ ./-]"
        r"(?:[0-9]{3}[.-][0-9]{4}|[0-9]{2,8}+(?:[ .-][0-9]{2,4}+){0,3})(?![0-9])"
        r"|(?<![0-9])[0-9]{7,13}+(?![0-9])",
        _DIGIT_CHARS,
        _is_valid_phone,
    ),
    CandidateGenerator(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        _DIGIT_CHARS,
        is_iban,
    ),
    CandidateGenerator(
        "ssn",
        r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])",
        _DIGIT_CHARS,
        _matches("^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    CandidateGenerator(
        "birthdate",
        r"(?<![0-9])(?:[0-9]{1,2}[./-][0-9]{1,2}[./-](?:[0-9]{2}){1,2}|[0-9]{4}-[0-9]{2}-[0-9]{2}"
        rf"|{_DAY} (?:of |de )?{_MONTH},? (?:de )?[0-9]{{4}}|(?=\p{{Lu}})\b{_MONTH} {_DAY},? [0-9]{{4}})(?![0-9])",
        _DIGIT_CHARS,
        _matches("(19|20)[0-9]{2}"),
    ),
    CandidateGenerator(
        "secret",
        r"""(?<=[=:] ?["']?)[^\s"',;]{6,}+""",
        ("=", ":"),
        _matches(r"^(?=\D*+\d)(?=\P{L}*+\p{L})"),
    ),
    CandidateGenerator(
        "secret",
        r"""(?<![^\s"'(])(?=[^\s0-9]{0,63}+[0-9])(?=[^\s\p{L}]{0,63}+\p{L})[^\s"',;=:(]{5,63}[^\s"',;=:().]"""
        r"""(?![^\s"',;).])""",
        _DIGIT_CHARS,
        _matches(r"[^\p{L}0-9./-]"),
    ),
    CandidateGenerator(
        "key",
        r"(?<![\w-])[\w-]{20,}+",
        ("",),
        _matches(r"^(A[KS]IA[A-Z0-9]{16}$|gh[opsu]_|[sr]k[_-]|xox[abp]-|AIza|eyJ)"),
    ),
    CandidateGenerator(
        "address",
        rf"(?<![\p{{L}}0-9])(?:{'|'.join(_STREET_PATTERNS)})(?![\p{{L}}0-9])",
        _DIGIT_CHARS,
        _matches(r"^(?!.*\b(19|20)[0-9]{2}\b)"),
    ),
    CandidateGenerator(
        "name",
        rf"(?=\p{{Lu}}[\p{{Ll}}'])(?<![\p{{L}}'-])(?!(?:{_HONORIFIC_PATTERN})\.)"
        rf"(?:(?={_PROPER_NOUN_PATTERN}{_NAME_CONTINUATION_PATTERN})(?!(?iu:{_SENTENCE_STARTER_PATTERN}) )|(?<=\b(?:{_NAME_PREFIX_PATTERN})))"
        rf"{_PROPER_NOUN_PATTERN}(?:{_NAME_CONTINUATION_PATTERN}){{0,2}}",
        ("",),
        _matches(rf"^(?!.*\b({_NON_NAME_PATTERN})s?\b)"),
    ),
)
PII_KINDS = tuple(
    dict.fromkeys(generator.kind for generator in BASE_GENERATORS + EXTENDED_GENERATORS)
)


def _add_match_offsets(found: Column) -> Column:
    """Add offsets and context to one generator's matches. Offsets are prefix sums of the gap and match lengths."""
    gaps, matches = found["gaps"], found["matches"]

    def build_candidates(offsets: Column) -> Column:
        return F.transform(
            matches,
            lambda match, index: F.struct(
                (offsets[index] + F.length(gaps[index])).alias("start"),
                offsets[index + 1].alias("end"),
                found["kind"].alias("kind"),
                match["value"].alias("value"),
                match["valid"].alias("valid"),
                F.right(gaps[index], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    segment_lengths = F.transform(
        matches, lambda match, index: F.length(gaps[index]) + F.length(match["value"])
    )
    return let(prefix_scan(segment_lengths), build_candidates)


def generate_candidates(
    text: Column, generators: tuple[CandidateGenerator, ...]
) -> Column:
    """Return all matches in a text with ``start`` and ``end`` in code points, ``kind``, ``value``, ``valid`` and context.

    Matches from the same generator never overlap, but matches from different generators can.
    """

    def contains_any(substrings: tuple[str, ...]) -> Column:
        return reduce(or_, (text.contains(substring) for substring in substrings))

    def find_matches(generator: CandidateGenerator, has_digit: Column) -> Column:
        def validate_match(value: Column) -> Column:
            return F.struct(
                value.alias("value"), generator.is_valid(value).alias("valid")
            )

        def build_result(values: Column) -> Column:
            matches = F.transform(values, validate_match)
            gaps = F.split(text, generator.pattern)
            result = F.struct(
                F.lit(generator.kind).alias("kind"),
                matches.alias("matches"),
                gaps.alias("gaps"),
            )
            return F.when(F.size(values) > 0, result)

        passes_prefilter = (
            has_digit
            if generator.signs == _DIGIT_CHARS
            else contains_any(generator.signs)
        )
        return F.when(
            passes_prefilter,
            let(F.regexp_extract_all(text, F.lit(generator.pattern), 0), build_result),
        )

    results = let(
        text.rlike("[0-9]"),
        lambda has_digit: F.array(
            *(find_matches(generator, has_digit) for generator in generators)
        ),
    )
    return F.flatten(F.transform(F.array_compact(results), _add_match_offsets))


def features(candidate: Column) -> Column:
    """Build a candidate's feature vector from its kind, format, boundary characters and context keywords."""
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]
    char_classes = (
        "0-9",
        "A-Z",
        "a-z",
        "g-zG-Z",
        " ",
        ".",
        "\\-",
        ":",
        "/",
        "(\\[",
        "+",
    )
    keyword_patterns = {
        group: rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})"
        for group, keywords in _CONTEXT_KEYWORDS.items()
    }
    context = F.concat_ws(" ", before, after)
    # Mask names in the length and character-count features: these carry no signal, and the trees would overfit to them.
    masked_value = F.when(candidate["kind"] == "name", "").otherwise(value)
    feature_cols = [
        *(candidate["kind"] == kind for kind in PII_KINDS[len(BASE_GENERATORS) :]),
        candidate["valid"],
        F.length(masked_value),
        *(
            F.length(F.regexp_replace(masked_value, f"[^{char_class}]+", ""))
            for char_class in char_classes
        ),
        value.rlike(rf"^(?:{'|'.join(GIVEN_NAMES)})[ -]"),
        value.rlike(r"^(?:(?:19|20)[0-9]{2}[ -]?){2,4}$"),
        before.rlike(r"[\p{L}\p{N}][./-]?\z"),
        after.rlike(r"^([\p{L}\p{N}]|[./-]\p{N})"),
        *(
            side.rlike(pattern)
            for side in (before, after)
            for pattern in keyword_patterns.values()
        ),
        reduce(
            or_,
            (
                (candidate["kind"] == kind) & context.rlike(keyword_patterns[group])
                for kind, group in _KEYWORD_GROUP_BY_KIND.items()
            ),
        ),
    ]
    return F.array(*(column.cast("double") for column in feature_cols))
