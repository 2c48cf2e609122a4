"""Annotated training sentences for corpora without labels. All values are synthetic."""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderloom.llm.pii.patterns import PII_CUES, NON_PII_CUES

# Template placeholders: # is a digit, ! a digit from 2 to 9, ~ a hexadecimal digit and * a word.
# A trailing = is a Luhn check digit, and ?? are the IBAN check digits.
_PII_TEMPLATES = {
    "email": (
        "*@*.com",
        "*.##@*.*.org",
        "*é*@*.fr",
        "*@*ü*.de",
        "* [at] * [dot] net",
        "*(at)*.es",
    ),
    "ip": (
        *(
            "1##.##.#.1##",
            "!#[.]1##[.]##[.]#",
            "2001:db8:~~~~::~~~",
            "fe80::~~~~:~~~~:~~~~:~~~~",
        ),
        "2a0~:~~~~:~~~:~~~~:~~:~~~~:~~~~:~~~",
    ),
    "card": (
        *(
            "4##############=",
            "5### #### #### ###=",
            "4###-####-####-###=",
            "37############=",
        ),
        *(
            "34## ###### ####=",
            "36###########=",
            "4###.####.####.###=",
            "4###############",
        ),
        "5### #### #### ####",
    ),
    "phone": (
        *(
            "+1 (###) ###-####",
            "+!# ### #######",
            "+!##########",
            "(!##) ###-####",
            "!##-###-####",
        ),
        *(
            "!##.###.####",
            "0! ## ## ## ##",
            "0!# #### ####",
            "0!##/######",
            "(0!#) #### ####",
        ),
    ),
    "ssn": ("1##-!#-####", "4##-!#-####", "5##-#!-####"),
    "iban": ("DE??" + "#" * 18, "ES??" + " ####" * 5, "GB?? WEST #### #### #### ##"),
}
# These formats count as PII only when preceded by a cue word.
_AMBIGUOUS_TEMPLATES = {
    "card": ("!############", "7###############"),
    "phone": ("!#########", "!## ### ###", "!##-####"),
    "ssn": ("1########", "4## ## ####"),
}
_NON_PII_TEMPLATES = (
    *(
        "20##-0!-1#",
        "1#.0!.19##",
        "0!/2#/20##",
        "20##-0!-2# 1#:3#:4#",
        "19##-20##",
        "0#:1#:2#",
    ),
    *(
        "19## 19## 20## 20##",
        "! ### ###",
        "!#.###.###",
        "#.########",
        "!###.######",
        "$!######",
    ),
    *(
        "1#########",
        "17###########",
        "1###############",
        "978-#-###-#####-#",
        "978##########",
    ),
    *(
        "~" * 40,
        "~" * 18,
        "~~~~~~~~-~~~~-####-####-############",
        "!#########*",
        "*_##########",
    ),
    *(
        "*@#.#.#",
        "*@*",
        "*@!x",
        "dead::beef",
        "a::b",
        "::",
        "#:#:#",
        "9##.3##.#.##",
        "!# !# !# !#",
    ),
    *(
        "AB## #### ####",
        "XY##############",
        "#." + "#" * 16,
        "!#####-###",
        "!######",
        "!#######",
    ),
)
_SYLLABLES = (
    "an",
    "ber",
    "co",
    "de",
    "el",
    "ing",
    "ka",
    "lo",
    "mi",
    "ne",
    "or",
    "ra",
    "st",
    "the",
)


def generate_annotated_examples(
    spark: SparkSession, count: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate sentences as ``text`` with labelled ``spans``: one if it contains PII, else none."""
    rng = random.Random(seed)
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    schema = pa.schema({"text": pa.string(), "spans": pa.list_(span_type)})
    rows = [_generate_example(rng) for _ in range(count)]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def _generate_example(rng: random.Random) -> dict:
    templates = _AMBIGUOUS_TEMPLATES if rng.random() < 0.2 else _PII_TEMPLATES
    kind = rng.choice(list(templates))
    template = rng.choice(templates[kind])
    cue = rng.choice([rng.choice(PII_CUES[kind]), rng.choice(NON_PII_CUES), "", ""])
    if templates is _AMBIGUOUS_TEMPLATES:
        is_pii = cue in PII_CUES[kind]
    else:
        is_pii = (
            cue not in NON_PII_CUES or kind in ("email", "iban") or template[0] in "+("
        )
    if rng.random() < 0.45:
        template = rng.choice(_NON_PII_TEMPLATES)
        is_pii = False
        cue = rng.choice([rng.choice(NON_PII_CUES), "", ""])

    prefix = " ".join([*(_word(rng) for _ in range(rng.randrange(5))), cue])
    prefix += rng.choice([" ", ": ", " is ", " no. "]) if cue else ""
    value = _fill_template(template, rng)
    suffix = (
        rng.choice([".", ", ", " ", " ", "\n"]) + _word(rng)
        if rng.random() < 0.9
        else ""
    )
    spans = (
        [{"kind": kind, "start": len(prefix), "end": len(prefix + value)}]
        if is_pii
        else []
    )
    return {"text": prefix + value + suffix.replace(".", ". "), "spans": spans}


def _word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))


def _fill_template(template: str, rng: random.Random) -> str:
    placeholders = {
        "#": string.digits,
        "!": string.digits[2:],
        "~": string.hexdigits[:16],
    }
    parts = (
        _word(rng) if char == "*" else rng.choice(placeholders.get(char, char))
        for char in template
    )
    value = "".join(parts)
    if value.endswith("="):
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        total = sum(
            sum(divmod(digit * (2 - index % 2), 10))
            for index, digit in enumerate(digits)
        )
        return value.replace("=", str(-total % 10))
    if "??" in value:
        rearranged = (value[4:] + value[:2] + "00").replace(" ", "")
        remainder = int("".join(str(int(char, 36)) for char in rearranged)) % 97
        return value.replace("??", f"{98 - remainder:02d}")
    return value
