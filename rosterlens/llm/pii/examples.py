"""Synthetic labelled sentences for training an initial model when no annotated data is available.

All values are randomly generated. PII values and hard negatives are embedded in templates with
context cues, and also appear without cues where the format alone should determine the label.
"""

import random
import string
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from rosterlens.runtime.summaries import create_local_table

SCHEMA = "text string, spans array<struct<kind:string,start:int,end:int>>"

# Placeholders for the formats below; each expands to one random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "!": "2345678",
    "%": "0123456789abcdef",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
_FILLERS = "the and of we then with also here der und que les para it was on a in this that".split()

_CARDS = ["#" * 16, "#### #### #### ####", "####-####-####-####", "3### ###### #####"]
_ISSUED_CARDS = [
    "4" + "#" * 15,
    "4### #### #### ####",
    "5###.####.####.####",
    "3### ###### #####",
]
_PHONES = [
    "(!##) ###-####",
    "!##-###-####",
    "!##.###.####",
    "0# ## ## ## ##",
    "0### #######",
]
_BARE_PHONES = ["!#########", "0##########"]
_SECRET_TOKENS = ["%" * 32, "%" * 40, "%" * 64, "*" * 24, "*" * 40]
_IDENTIFIERS = ["~~~~~~_~~~~~~~_v#_~~~~~", "~~~/~~~~~~~/20##/~~~~~~~-~~~~"]
_NUMBERS = ["!#.######", "!# !# !#", "!##-!##", "!#/!#", "!##-####"]
_REFERENCE_CODE_TEMPLATES = [
    "order {}",
    "invoice no. {}",
    "tracking id: {}",
    "serial {}",
    "part {}",
    "SKU {}",
]

# Each entry is (PII kind or None for a negative example, value formats, context templates).
_EXAMPLE_SPECS = [
    (
        "card",
        _CARDS,
        ["{}", "{}", "card number {}", "Visa: {}", "paid with {}", "carte {}"],
    ),
    (
        "card",
        _ISSUED_CARDS,
        ["{}", "{} 09/27", "{} 11 26", "card {} 03/29 cvc 321", "Visa {}"],
    ),
    (
        "phone",
        _PHONES,
        ["{}", "call me on {}", "Tel. {}", "phone: {}", "fax {}", "reach us at {}"],
    ),
    (
        "phone",
        ["!##-####", "!## ### ###", "+## ### ###"],
        ["call {}", "mobile: {}", "Telefon {}"],
    ),
    ("phone", _BARE_PHONES, ["call {}", "Phone: {}", "WhatsApp {}"]),
    (
        "phone",
        ["+1 (###) ###-####", "1-!##-###-####"],
        ["{}", "call {}", "{} 2021-06-30 14"],
    ),
    ("ssn", ["!##-##-####"], ["{}", "SSN {}", "social security number: {}"]),
    (
        "ssn",
        ["!########", "!## ## ####"],
        ["SSN: {}", "social security no. {}", "taxpayer {}"],
    ),
    (
        "iban",
        ["DE## #### #### #### #### ##", "GB##^^^^" + "#" * 14],
        ["{}", "IBAN: {}"],
    ),
    (
        "ip",
        ["2%%%:" + ":".join(["%%%%"] * 7), "2%%%:%%%::%%%:%#"],
        ["{}", "login from {}"],
    ),
    (
        "email",
        ["~~~~~ [at] ~~~~~~ [dot] com", "~~~.~~~~(at)~~~~~.org"],
        ["{}", "write to {}"],
    ),
    (
        "secret",
        _SECRET_TOKENS,
        ['token = "{}"', "api_key: {}", "Bearer {}", "secret={}", "the key is {}"],
    ),
    (
        "secret",
        ["AKIA#" + "^" * 15, "ghp_#" + "*" * 35, "sk-#" + "*" * 31],
        ["{}", "use {}"],
    ),
    ("secret", ["~~~~~~##", "****#****$"], ["password: {}", 'pwd="{}"', "PASSWORD={}"]),
    (None, ["~~~~~~~", "~~~~~."], ["password: {}", "Password: {}"]),
    (
        None,
        _CARDS + _PHONES + ["!##-##-####", "!########", "AB##" + "^" * 8],
        _REFERENCE_CODE_TEMPLATES,
    ),
    (
        None,
        _SECRET_TOKENS[:3],
        ["{}", "commit {}", "sha256: {}", 'checksum = "{}"', "md5 {}"],
    ),
    (None, _IDENTIFIERS, ["{}", "file {}", "x = {}"]),
    (None, ["978-#-###-#####-#", "978##########"], ["{}", "ISBN {}", "barcode {}"]),
    (
        None,
        ["1" + "#" * 12, "#" * 12, "#" * 22, "!########", "# # # # # # # # # # # #"],
        ["{}"],
    ),
    (
        None,
        ["20##-0!-1#", "1#.0!.19##", "19##-20##", "20##-0!-2# 1#", "!#.##", "!#-!#"],
        ["{}"],
    ),
    (
        None,
        ["19## 19## 19## 19##", "19## 20## 20##", "20## 20## 20## 20##"],
        ["{}", "in {}"],
    ),
    (
        None,
        [*_BARE_PHONES, "1" + "#" * 9],
        ["{}", "{}", "timestamp: {}", *_REFERENCE_CODE_TEMPLATES],
    ),
    (None, _NUMBERS, ["{}", "pages {}", "score {}"]),
    (
        None,
        ["!## ### ###", "!#.###.###", "#" * 16],
        ["{} people", "{} bytes", "a total of {}"],
    ),
    (
        None,
        ["0." + "#" * 16, "1#:!#:!#", "!.!.!###.#", "+!.##", "+!##"],
        ["{}", "version {}"],
    ),
]


def generate_synthetic_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` sentences, each labelled with its PII ``spans``."""
    return create_local_table(
        spark, _generate_sentences(count, random.Random(seed)), SCHEMA
    )


def _generate_sentences(
    count: int, rng: random.Random
) -> Iterator[tuple[str, list[dict]]]:
    def random_filler() -> str:
        return " ".join(rng.choices(_FILLERS, k=rng.randrange(8)))

    for _ in range(count):
        kind, formats, templates = rng.choice(_EXAMPLE_SPECS)
        value = "".join(
            rng.choice(_ALPHABETS.get(char, char)) for char in rng.choice(formats)
        )
        prefix, _, suffix = rng.choice(templates).partition("{}")
        before = f"{random_filler()} {prefix}".lstrip()
        span = {"kind": kind, "start": len(before), "end": len(before) + len(value)}
        yield f"{before}{value}{suffix}{rng.choice(['', '.', ','])} {random_filler()}", [
            span
        ] * bool(
            kind
        )
