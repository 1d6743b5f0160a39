"""Synthetic labelled sentences for bootstrapping a PII model when no labelled data is available.

No real data is used: values are randomly generated from format templates and surrounded by filler words.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpot.llm.expressions import nested_literal, let
from stockpot.llm.pii_candidates import GIVEN_NAMES, is_iban, passes_luhn
from stockpot.operators.ordering import SEED

# Each placeholder in a format is replaced with a random character from its alphabet. "?" marks a check digit.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "&": string.ascii_uppercase + "234567",
    "~": string.ascii_lowercase,
    "*": string.ascii_letters + string.digits,
}
_PHONE_FORMATS = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "+1 (###) ###-####",
    "+## ### #######",
    "0### #######",
    "0# ## ## ## ##",
)
_CARD_FORMATS = (
    "4##############?",
    "5### #### #### ###?",
    "4###-####-####-###?",
    "37############?",
)
_NUMBER_FORMATS = ("#" * 8, "#" * 9, "#" * 10, "#" * 12, "#" * 13, "#" * 18)
_DATE_FORMATS = (
    "1#/0#/19##",
    "2#.1#.19##",
    "19##-0#-1#",
    "#/#/200#",
    "201#-1#-2#",
    "1#/0#/##",
    "June 1#, 19##",
    "Sept. #th 200#",
    "2# April 19##",
    "#. Dezember 19##",
    "1# août 200#",
    "# de enero de 19##",
)
_PASSWORD_FORMATS = (
    "^~~~~##!",
    "*" * 11 + "#",
    "~~~~~~##",
    "~~~#~~~##",
    "~#~~#~",
    "^~~~~~~~20##",
    "~~~~$^#~~",
)
_FULL_NAME_FORMATS = (
    "^~~~ ^~~~~~",
    "^~~~~~~ ^~~~~~~~~",
    "^~~~-^~~~~ ^~~",
    "^~~~~ ^~~ ^~~~~~~",
    "^~ ^~~",
)
_KNOWN_NAME_FORMATS = tuple(
    f"{name} {suffix}"
    for name in GIVEN_NAMES[::9]
    for suffix in ("^~~~~", "^. ^~~~~~~", "^~~~-^~~~~~")
)
_HEADING_FORMATS = tuple(
    " ".join("^".ljust(length, "~") for length in word_lengths)
    for word_lengths in (
        *product(range(2, 10), repeat=2),
        *product((3, 5, 8), repeat=3),
    )
)
_PLACE_FORMATS = tuple(
    f"{name} {kind}"
    for name in ("^~~~~", "Mary ^~~~~", "Paul")
    for kind in ("Park", "College", "Hotel")
)
_RANDOM_STRING_FORMATS = (
    "%" * 18,
    "%" * 32,
    "%" * 40,
    "%" * 64,
    "*" * 24,
    "*" * 40,
    "&" * 40,
)
_WORD_FORMATS = (
    "~" * 7,
    "^" + "~" * 9,
    "~" * 14,
    "~" * 21,
    "^" + "~" * 23,
    "^" * 20,
    "^" * 26,
    "~~~~~~-~~~~~~~-~~~~~~~~",
)
_NAME_FORMATS = (
    "^~~",
    "^~~~~~",
    "^~~~~~~~",
    "^~~~ ^~~~~~",
    "^~~~-^~~~~ ^~~",
    "^~~~~ ^~~ ^~~~~~~",
    "^~",
)
_ADDRESS_FORMATS = (
    "## ^~~~~ Street",
    "### ^~~~ ^~~~~ Ave",
    "4### ^~~ Rd",
    "##, rue de la ^~~~",
    "^~~~~straße ##",
    "^~~~~~weg #b",
    "Calle ^~~~~, ##",
)
_YEAR_OR_ADDRESS_FORMATS = ("19## ^~~~ Street", "20## ^~~~~ Way", "^~~~~~~platz 20##")
_NEUTRAL_CONTEXTS = ("{}", "{}", "see {}", "is {}", "({})")
_IDENTIFIER_CONTEXTS = (
    "order {}",
    "Invoice no. {}",
    "tracking number: {}",
    "serial {}",
    "ticket #{}",
    "Bestellung {}",
    "pedido {}",
)
_PHONE_CONTEXTS = (
    "call me on {}",
    "Phone: {}",
    "tel. {}",
    "Telefon {}",
    "teléfono {}",
    "mobile {}",
    "dial {}",
)
_CREDENTIAL_CONTEXTS = (
    "password={}",
    "Password: {}",
    'token = "{}"',
    "api_key='{}'",
    'SECRET = "{}"',
    "Passwort: {}",
    "pwd={}",
)

# Each entry is (space-separated PII kinds, value formats, context templates). Negative examples have no kinds.
_EXAMPLE_SPECS = (
    ("telephone", (*_PHONE_FORMATS, "### ### ###", "0## #### ####"), _PHONE_CONTEXTS),
    (
        "telephone",
        ("#" * 7, "#" * 9, "#" * 10, "0" + "#" * 10, "#" * 12),
        _PHONE_CONTEXTS,
    ),
    ("telephone", _PHONE_FORMATS[:5], _NEUTRAL_CONTEXTS),
    ("account", _CARD_FORMATS, (*_NEUTRAL_CONTEXTS, "card {}", "Visa: {}", "carte {}")),
    (
        "account",
        (*_NUMBER_FORMATS, "#" * 16),
        ("account number {}", "Konto {}", "bank acct: {}", "card no. {}", "cuenta {}"),
    ),
    (
        "account",
        ("#" * 16, "#### #### #### ####", "####-####-####-####"),
        _NEUTRAL_CONTEXTS,
    ),
    (
        "iban",
        ("DE?? #### #### #### #### ##", "GB??^^^^##############", "ES??" + "#" * 20),
        (*_NEUTRAL_CONTEXTS, "IBAN: {}"),
    ),
    ("ssn", ("1##-#1-###1", "5##-#2-###3"), (*_NEUTRAL_CONTEXTS, "SSN {}")),
    (
        "ssn",
        ("###-##-####", "#" * 9, "### ## ####"),
        ("SSN: {}", "social security number {}", "tax id {}"),
    ),
    (
        "birthdate",
        _DATE_FORMATS,
        (
            "born {}",
            "Date of birth: {}",
            "DOB {}",
            "{} geboren",
            "date de naissance {}",
        ),
    ),
    (
        "mailbox",
        ("~~~~ at ~~~~~~ dot com", "~~.~~~~ [at] ~~~~~ [dot] org", "~~~##(at)~~~~~.de"),
        (*_NEUTRAL_CONTEXTS, "mail {}"),
    ),
    (
        "host",
        ("2%%%:%%%:%%%%:%%:%%%%:%%%%:%%%:%%%%", "2%%%:%%%::%%%%:%", "fe80::%%%%"),
        (*_NEUTRAL_CONTEXTS, "client ip {}"),
    ),
    ("secret key", (*_RANDOM_STRING_FORMATS, *_PASSWORD_FORMATS), _CREDENTIAL_CONTEXTS),
    (
        "secret key",
        _RANDOM_STRING_FORMATS[1:],
        ("Bearer {}", "the key is {}", "secret {}"),
    ),
    (
        "secret",
        _PASSWORD_FORMATS,
        (
            "the old password was {}",
            "Kennwort {}",
            "pwd {}",
            'contraseña "{}"',
            "set pw to {}",
        ),
    ),
    (
        "key",
        (
            "AKIA" + "&" * 16,
            "ASIA" + "^" * 16,
            "ghp_" + "*" * 36,
            "sk-" + "*" * 32,
            "AIza" + "*" * 35,
        ),
        _NEUTRAL_CONTEXTS,
    ),
    (
        "address",
        _ADDRESS_FORMATS,
        (*_NEUTRAL_CONTEXTS, "lives at {}", "send the order to {}"),
    ),
    (
        "address",
        (*_ADDRESS_FORMATS, *_YEAR_OR_ADDRESS_FORMATS),
        ("Address: {}", "my address is {}", "company address: {}"),
    ),
    (
        "name",
        _NAME_FORMATS,
        (
            "Dr. {}",
            "Ms. {}",
            "Herr {}",
            "Dear {}",
            "my name is {}",
            "Name: {}",
            "contact Mr. {}",
        ),
    ),
    (
        "name",
        (*_FULL_NAME_FORMATS, *_KNOWN_NAME_FORMATS[:3]),
        ("my friend {}", "Sincerely, {}", "{} wrote", "{} told", "phone {}"),
    ),
    ("name", _KNOWN_NAME_FORMATS, (*_NEUTRAL_CONTEXTS, "from {}", "the order of {}")),
    ("", _FULL_NAME_FORMATS, (*_NEUTRAL_CONTEXTS, "from {}", "the {}", "in {}")),
    ("", _HEADING_FORMATS, (*_NEUTRAL_CONTEXTS, "from {}", "the order of {}")),
    (
        "",
        ("##-## ##-## ##", "## ## ## ## ## ##", "##.## ##.## ##.##", "### ## ### ##"),
        _NEUTRAL_CONTEXTS,
    ),
    (
        "",
        _PLACE_FORMATS,
        (*_NEUTRAL_CONTEXTS, "my friend at {}", "{} wrote", "phone {}"),
    ),
    (
        "",
        (*_PASSWORD_FORMATS, "^^####^", "~~~~#.##", "####~~~~"),
        (*_NEUTRAL_CONTEXTS, *_IDENTIFIER_CONTEXTS, "model {}", "version {}"),
    ),
    (
        "",
        ("19## 19## 20## 20##", "20##-20##-20##-20##", "20## 20## 20##"),
        (*_NEUTRAL_CONTEXTS, "in {}", "year {}"),
    ),
    ("", _YEAR_OR_ADDRESS_FORMATS, ("in {}", "since {}", "published {}")),
    (
        "",
        ("3##.4##.#.#", "##.#.####.##", "//~~~~~.org/~~#", *_WORD_FORMATS[:2]),
        ("address: {}", "host: {}", "server={}"),
    ),
    (
        "",
        _NAME_FORMATS,
        (
            "File name: {}",
            "the product name is {}",
            "Project name: {}",
            "Scientific name: {}",
        ),
    ),
    ("", ("Sir", "Customer", "Readers", "Team ^~~~~"), ("Dear {}",)),
    (
        "",
        (
            *_NUMBER_FORMATS,
            "#" * 16,
            "###-###-####",
            "###-##-####",
            "####-####-####-####",
            "^^##^^^^########",
        ),
        _IDENTIFIER_CONTEXTS,
    ),
    ("", _NUMBER_FORMATS, (*_NEUTRAL_CONTEXTS, "timestamp={}", "total: {}")),
    (
        "",
        (
            "19##-20##",
            "##.##",
            "## ###",
            "### ### ###",
            "##-##",
            "###.####",
            "##/##",
            "#.##########",
        ),
        _NEUTRAL_CONTEXTS,
    ),
    (
        "",
        (
            "978-#-####-####-#",
            "##.#.####.###",
            "3##.4##.###.###",
            "##.###.##.###",
            "20##.##.##",
        ),
        _NEUTRAL_CONTEXTS,
    ),
    (
        "",
        _DATE_FORMATS,
        (*_NEUTRAL_CONTEXTS, "published {}", "Updated: {}", "due by {}"),
    ),
    (
        "",
        ("1#:3#:0#", "#:##:##", "%%::%%%", "##:##:##:##"),
        (*_NEUTRAL_CONTEXTS, "time: {}"),
    ),
    (
        "",
        ("~~~~ at ~~~~.^~~", "available at ~~~~~~.com", "~~~ at the dot ~~~~~"),
        _NEUTRAL_CONTEXTS,
    ),
    (
        "",
        _RANDOM_STRING_FORMATS,
        (*_NEUTRAL_CONTEXTS, "commit {}", "checksum: {}", 'sha = "{}"', "id={}"),
    ),
    (
        "",
        (*_WORD_FORMATS, "//~~~.~~~~~.org/~~#", "~~~_~~~~(#)"),
        (*_NEUTRAL_CONTEXTS, "Note: {}", 'name = "{}"', "mode={}"),
    ),
    ("", _WORD_FORMATS[:4], ("the key point: {}", "a secret {}", "a token of {}")),
)
_PREFIX_FORMATS = ("", "~~~ ~~~~~ ", "^~~ ~~~~~~, ~~ ", "~~~~.\n", "~~~~~~~ ~~ ~~~ ")
_SUFFIX_FORMATS = ("", " ~~~~ ~~~", ". ^~~ ~~~~", ", ~~~~~", "\n^~~~", "!! ~~~")


def _fill_check_digits(value: Column) -> Column:
    def find_first_valid(
        placeholder: str, is_valid: Callable[[Column], Column]
    ) -> Column:
        check_digits = F.sequence(F.lit(0), F.lit(10 ** len(placeholder) - 1))
        candidates = F.transform(
            check_digits,
            lambda number: F.replace(
                value, F.lit(placeholder), F.lpad(number, len(placeholder), "0")
            ),
        )
        return F.filter(candidates, is_valid)[0]

    card_number = find_first_valid(
        "?", lambda candidate: passes_luhn(F.translate(candidate, " -", ""))
    )
    return (
        F.when(value.contains("??"), find_first_valid("??", is_iban))
        .when(value.contains("?"), card_number)
        .otherwise(value)
    )


def generate_synthetic_examples(
    spark: SparkSession, count: int = 8000, seed: int = SEED
) -> DataFrame:
    """Generate ``count`` rows of ``text`` labelled with PII ``spans``. The output is deterministic for a given seed."""

    def random_index(size: Column, *salts: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "id", *salts), size).cast("int")

    def random_choice(options: Column, salt: str) -> Column:
        return options[random_index(F.size(options), F.lit(salt))]

    def generate_string(formats: Column, salt: str) -> Column:
        def fill_placeholder(symbol: Column, index: Column) -> Column:
            alphabet = F.coalesce(
                nested_literal(_PLACEHOLDER_ALPHABETS, "map<string, string>")[symbol],
                symbol,
            )
            return F.substring(
                alphabet,
                random_index(
                    F.greatest(F.length(alphabet), F.lit(1)), F.lit(salt), index
                )
                + 1,
                1,
            )

        return F.array_join(
            F.transform(F.split(random_choice(formats, salt), ""), fill_placeholder), ""
        )

    specs = [
        {"kinds": kinds.split(), "shapes": formats, "phrases": contexts}
        for kinds, formats, contexts in _EXAMPLE_SPECS
    ]
    specs = nested_literal(
        specs,
        "array<struct<kinds: array<string>, shapes: array<string>, phrases: array<string>>>",
    )
    context_parts = F.split(random_choice(F.col("case.phrases"), "phrase"), r"\{}")
    example_struct = F.struct(
        F.col("case.kinds"),
        F.concat(
            generate_string(F.lit(list(_PREFIX_FORMATS)), "opening"), context_parts[0]
        ).alias("before"),
        let(generate_string(F.col("case.shapes"), "value"), _fill_check_digits).alias(
            "value"
        ),
        F.concat(
            context_parts[1], generate_string(F.lit(list(_SUFFIX_FORMATS)), "ending")
        ).alias("after"),
    )
    span_expr = "named_struct('start', length(before), 'end', length(before) + length(value), 'kinds', kinds)"
    return (
        spark.range(count)
        .withColumn("case", random_choice(specs, "case"))
        .select(F.inline(F.array(example_struct)))
        .selectExpr(
            "concat(before, value, after) AS text",
            f"if(size(kinds) > 0, array({span_expr}), array()) AS spans",
        )
    )
