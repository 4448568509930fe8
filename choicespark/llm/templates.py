"""Normalise text into a template by replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from choicespark.llm.text import bind, null_to_empty

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Numbers that are spelt out.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of money, proportion, length, mass, volume, time, speed and temperature.
UNITS = """
    $ € £ ¥ dollar dollars cent cents euro euros yen rupee rupees
    % percent
    mm cm m km millimeter millimeters millimetre millimetres centimeter centimeters centimetre centimetres
    meter meters metre metres kilometer kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons tonne tonnes
    ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph
    ° degree degrees celsius fahrenheit
""".split()

# Words that are capitalised at the start of a sentence or question and should not be treated as names.
SENTENCE_OPENERS = """
    a after all an and as assume at before both but by calculate can compute determine did do does during each
    evaluate every find for from given he her his how if in is it its let my no of on or our she since so solve
    some suppose that the their then there these they this those to today tomorrow we what when where which while
    who why will with yesterday you
""".split()

_NON_NAME_WORDS = "|".join(
    word.capitalize() for word in SENTENCE_OPENERS + NUMBER_WORDS
)
_NAME_WORD = (
    rf"(?=\p{{Lu}})(?!(?:{_NON_NAME_WORDS})\b)\p{{Lu}}[\p{{Ll}}\p{{M}}]++(?!\p{{L}})"
)
# Scripts written without spaces between words: Thai, Lao, Myanmar, Khmer, kana and the Han blocks.
_UNSPACED_SCRIPTS = r"฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\x{20000}-\x{3FFFF}"
_WORD = rf"[a-zA-Z[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPTS}]]]+|\p{{L}}\p{{M}}*"
# Matches a name of up to three words, a word (one letter in unspaced scripts), a number with its separators, or a
# unit symbol. Everything else is skipped.
_TOKEN = rf"{_NAME_WORD}(?: {_NAME_WORD}){{0,2}}|{_WORD}|[0-9](?:[0-9.,]*[0-9])?|\p{{N}}+|[$€£¥%°]"
# Consume the most common delimiters up front to avoid a failed match attempt at each of their characters.
_NEXT_TOKEN = rf"[ .,]?+ ?+({_TOKEN})"


def canonicalise(text: Column | str) -> Column:
    """Return a struct of lowercase ``tokens`` and a ``template`` with one entry per token; both are empty for null."""

    def to_template_token(raw_token: Column, token: Column) -> Column:
        is_name = (
            (raw_token != token)
            & ~token.isin(SENTENCE_OPENERS)
            & (raw_token != upper(raw_token))
        )
        return (
            when(
                (raw_token == token)
                & (token >= ":")
                & ~token.isin(NUMBER_WORDS + UNITS),
                token,
            )
            .when((token >= "0") & (token < ":") | token.isin(NUMBER_WORDS), NUMBER)
            .when(token.isin(UNITS), UNIT)
            .when(is_name, NAME)
            .otherwise(token)
        )

    def build_template_struct(raw_tokens: Column) -> Column:
        return bind(
            transform(raw_tokens, lambda token: lower(token)),
            lambda tokens: struct(
                tokens.alias("tokens"),
                zip_with(raw_tokens, tokens, to_template_token).alias("template"),
            ),
        )

    return bind(
        regexp_extract_all(null_to_empty(text), lit(_NEXT_TOKEN), 1),
        build_template_struct,
    )
