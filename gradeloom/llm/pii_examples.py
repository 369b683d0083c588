"""Synthetic training data for the PII tagger, for users without labelled data of their own.

Every value is randomly generated from a template, in which ``9`` is a digit, ``x`` a lowercase letter, ``X`` an
uppercase letter, ``h`` a hex digit, ``*`` a letter or digit, and ``{name}`` a key of ``_PLACEHOLDER_GENERATORS``.
Literal words must therefore come from placeholders. The tagger only sees word shapes, so nothing else needs to be real.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from gradeloom.llm.word_shapes import CUES, passes_luhn
from gradeloom.sources.local import create_local_df

LABELLED_SCHEMA = (
    "text STRING, spans ARRAY<STRUCT<kind: STRING, start: LONG, end: LONG>>"
)

# Templates for each PII kind. The labelled span is delimited by « and ».
_PII_TEMPLATES = {
    "email": [
        "«{user}@{word}.{domain}»",
        "«{user}@{word}9.{word}.{domain}»",
        "«{user}@{word}.xx»",
        "«{user} [{at}] {word} [{dot}] {domain}»",
        "«{user}({at}){word}.{domain}»",
        "«{word} {at} {word} {dot} {domain}»",
    ],
    "ip": [
        "«{octet}.{octet}.{octet}.{octet}»",
        "«99x9:xx9:99x9:9x9:hhh9:9x9x:9x9:x999»",
    ],
    "card": [
        "«{card_number}»",
        "«9999 9999 9999 9999»",
        "«9999-9999-9999-9999»",
        "«9999.9999.9999.9999»",
        "{card} «9999999999999999»",
        "{card}: «9999 999999 99999»",
    ],
    "phone": [
        "«+9 (999) 999-9999»",
        "«+99 99 9999 9999»",
        "«+99999999999»",
        "«(999) 999-9999»",
        "«999-999-9999»",
        "«999.999.9999»",
        "{phone}: «9999999999»",
        "{phone} «9999 999999»",
    ],
    "name": [
        "{title}. «{Word}»",
        "{title}. «{Word} {Word}»",
        "{title} «{Word} {Word}»",
        "{title}. «X. {Word}»",
    ],
    "secret": [
        '{secret} = "«{code}»"',
        "{secret}: «{code}»",
        "{secret}=«{code}»",
        "{secret} «{code}»",
        "«XXXXXX99XXX9XXXXXXXX»",
    ],
}

# Hard negatives: text that resembles PII but is not.
_HARD_NEGATIVE_TEMPLATES = [
    *(
        "9999-99-99",
        "99.99.9999",
        "99/99/9999",
        "99:99",
        "99:99:99",
        "9999-9999",
        "999-999",
        "(9999)",
        "[99]",
    ),
    *(
        "9",
        "99",
        "999",
        "9999",
        "99999",
        "9999999",
        "9999999999",
        "9999 9999",
        "999 999",
        "{serial_number}",
    ),
    *(
        "9.9",
        "9.9.9",
        "9.99.999",
        "$99.99",
        "9,999,999",
        "99%",
        "+99",
        "-9.99",
        "x9",
        "XX-9999",
        "{code}",
    ),
    *(
        "{too_large}.{too_large}.{too_large}.{too_large}",
        "{word}.{domain}",
        "xxxxx://xxx.{word}.{domain}/{word}",
    ),
    *(
        "{word}.{word}",
        "{word}_{word}",
        "{word}-{word}",
        "{word}'x",
        "@{word}",
        '{word} = "{word}"',
        "({word})",
    ),
    *(
        "{Word} {Word}",
        "{Word} {Word} {Word}",
        "XXX {Word}",
        "XX XX-XX 9.9",
        "X. {Word}",
        "{word}. {Word}",
    ),
    *(
        "{at}",
        "{at} {word}",
        "{at} {at}",
        "{dot}",
        "{domain}",
        "{phone}",
        "{card}",
        "{secret}",
        "X",
        "XXX",
        "XXxx",
    ),
    *(
        "|",
        "{mark}",
        "{word}{mark}",
        "{word}{mark}{word}",
        "{mark}{word}{mark}",
        "{mark}{mark}{word}{mark}{mark}",
    ),
]


def _random_word(draw: random.Random) -> str:
    return "".join(draw.choices(string.ascii_lowercase, k=draw.randint(5, 9)))


def _random_card_number(draw: random.Random, valid: bool) -> str:
    prefix = "".join(draw.choices(string.digits, k=15))
    return next(
        prefix + check_digit
        for check_digit in string.digits
        if passes_luhn(prefix + check_digit) == valid
    )


_ALPHABETS = {
    "9": string.digits,
    "x": string.ascii_lowercase,
    "X": string.ascii_uppercase,
    "h": string.hexdigits[:16],
    "*": string.ascii_letters + string.digits,
}
_PLACEHOLDER_GENERATORS = {
    **{
        name: lambda draw, words=words: draw.choice(words)
        for name, words in CUES.items()
    },
    "word": _random_word,
    "Word": lambda draw: _random_word(draw).title(),
    "user": lambda draw: _fill_template(
        "{word}" + draw.choice(["", ".{word}", ".99", "99", "_{word}"]), draw
    ),
    "octet": lambda draw: str(draw.randrange(draw.choice([10, 256, 256]))),
    "too_large": lambda draw: str(draw.randrange(256, 1000)),
    "card_number": lambda draw: _random_card_number(draw, valid=True),
    "serial_number": lambda draw: _random_card_number(draw, valid=False),
    "code": lambda draw: _fill_template(
        "x9" + draw.choice("h*") * draw.randint(22, 46), draw
    ),
    "mark": lambda draw: draw.choice(string.punctuation + "€…") * draw.randint(1, 3),
}


def generate_labelled_examples(
    spark: SparkSession, n_lines: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate lines of ``text`` with labelled PII ``spans``, mixed with plain words, hard negatives and noise."""
    draw = random.Random(seed)
    return create_local_df(
        spark, (_generate_line(draw) for _ in range(n_lines)), LABELLED_SCHEMA
    )


def _fill_template(template: str, draw: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        return (
            _PLACEHOLDER_GENERATORS[match[1]](draw)
            if match[1]
            else draw.choice(_ALPHABETS[match[0]])
        )

    return re.sub(r"\{(\w+)\}|[9xXh*]", expand_placeholder, template)


def _generate_line(draw: random.Random) -> tuple[str, list[dict]]:
    is_noisy = draw.random() < 0.2
    separator = (
        draw.choice([" | ", "!! ", _fill_template("{mark} ", draw)])
        if is_noisy
        else " "
    )
    text, spans = "", []
    for _ in range(draw.randint(1, 12)):
        choice = draw.random()
        if choice < 0.1:
            kind = draw.choice(list(_PII_TEMPLATES))
            prefix, value, suffix = re.split(
                "[«»]", _fill_template(draw.choice(_PII_TEMPLATES[kind]), draw)
            )
            spans.append(
                {
                    "kind": kind,
                    "start": len(text + prefix),
                    "end": len(text + prefix + value),
                }
            )
            text += prefix + value + suffix
        else:
            filler = _fill_template(
                (
                    draw.choice(_HARD_NEGATIVE_TEMPLATES)
                    if choice < 0.4
                    else "{Word}" if choice < 0.5 else "{word}"
                ),
                draw,
            )
            text += " ".join(
                [filler]
                * (10 if draw.random() < 0.03 and not filler[0].isdigit() else 1)
            )
        text += draw.choice(["", "", "", "", "", "", ",", "."]) + separator
    return (text.upper() if draw.random() < 0.08 else text), spans
