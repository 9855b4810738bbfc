"""Column expressions for tokenizing text and building templates.

A text's *words* are its lowercased numbers, words and unit symbols; punctuation and whitespace are
ignored. Its *template* replaces each number, unit, personal pronoun and name with a typed
placeholder, or *slot*. For example, "Ann walks 3 miles" becomes ``<name> walks <number> <unit>``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = "<number>"
UNIT = "<unit>"
PRONOUN = "<pronoun>"
NAME = "<name>"

#: Matches a word, a number, a single Chinese or Japanese character, or a currency or unit symbol.
TOKEN_PATTERN = (
    r"(?:[a-zA-Z]++|[\p{L}\p{M}&&[^\x{3040}-\x{9fff}]])++|[0-9]++(?:[.,][0-9]++)*+"
    r"|[\x{3040}-\x{9fff}\p{Sc}%°]"
)

# Each list covers English, French, German and Spanish. Words that are also articles, or common
# words in another of these languages, are excluded.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen
    zéro deux trois quatre cinq sept huit neuf dix onze douze vingt trente quarante cinquante mille
    eins zwei drei vier fünf sechs sieben acht neun zehn zwölf zwanzig dreißig hundert tausend
    cero uno dos tres cuatro cinco seis siete ocho nueve diez doce veinte treinta cien mil"""
#: Units of length, mass, volume, time, speed, currency and proportion.
UNITS = """mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers
    kilometre kilometres inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons ounce ounces oz pound pounds lb lbs
    ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years mph kph
    $ € £ ¥ ₹ dollar dollars euro euros cent cents yen rupee rupees
    % percent ° degree degrees
    mètre mètres kilomètre kilomètres gramme grammes heure heures jour jours semaines mois ans
    gramm kilogramm sekunden minuten stunde stunden tage woche wochen monate jahr jahre prozent
    metros kilómetro kilómetros gramos litros segundos minutos hora horas día días semanas años"""
#: Pronouns change when a name is replaced, but not one-to-one: "his" and "him" both become "her".
PRONOUNS = "he she him her his hers himself herself il elle er sie ihm ihn ihr él ella"
#: Common sentence-initial words, which are not treated as names even when capitalized.
SENTENCE_OPENERS = """a after an and as at before but by calculate each every find for from given
    how i if in is it of on since so suppose that the then there these they this to we what when
    where which while who why with you
    combien comment dans la le les où pourquoi quand quel quelle qui si un une
    das der die ein eine wann warum was welche welcher wenn wer wie wo
    cómo cuál cuándo cuánto cuántos dónde el en las los qué quién una"""


@dataclass(frozen=True)
class WordLists:
    """Lowercase word lists used to detect slots. Override them for other languages or domains."""

    numbers: Sequence[str] = tuple(NUMBER_WORDS.split())
    units: Sequence[str] = tuple(UNITS.split())
    pronouns: Sequence[str] = tuple(PRONOUNS.split())
    sentence_openers: Sequence[str] = tuple(SENTENCE_OPENERS.split())


def extract_words(text_col: str) -> Column:
    """Tokenize a text column into an array of lowercased words."""
    return F.expr(_tokens(f"lower({text_col})"))


def build_base_template(words_col: str, word_lists: WordLists) -> Column:
    """Build the case-insensitive template, which has every slot type except names."""
    is_slot_word = _is_in_sql(
        "word", [*word_lists.numbers, *word_lists.units, *word_lists.pronouns]
    )
    return F.expr(f"""transform({words_col}, word -> CASE
            WHEN word < ':' AND word >= '0' THEN '{NUMBER}'
            WHEN NOT {is_slot_word} THEN word
            WHEN {_is_in_sql("word", word_lists.numbers)} THEN '{NUMBER}'
            WHEN {_is_in_sql("word", word_lists.pronouns)} THEN '{PRONOUN}'
            ELSE '{UNIT}' END)""")


def with_name_slots(
    template_col: str, text_col: str, word_lists: WordLists, start_index: str
) -> Column:
    """Replace literal words capitalized in ``text_col`` with name slots, from ``start_index`` on."""
    capital_flags = f"transform({_tokens(text_col)}, (token, i) -> i >= {start_index} AND token != lower(token))"
    is_opener = _is_in_sql("word", word_lists.sentence_openers)
    is_name = f"has_capital AND word NOT LIKE '<%' AND NOT {is_opener}"
    return F.expr(
        f"""zip_with({template_col}, slice({capital_flags}, 1, size({template_col})),
            (word, has_capital) -> if({is_name}, '{NAME}', word))"""
    )


def is_slot(part: Column) -> Column:
    return part.startswith("<")


def _tokens(text_expr: str) -> str:
    return f"regexp_extract_all({text_expr}, r'{TOKEN_PATTERN}', 0)"


def _is_in_sql(expr: str, values: Sequence[str]) -> str:
    """Build an ``IN`` predicate as SQL, since one JVM call per literal is slow for long lists."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return "{} IN ('{}')".format(expr, "', '".join(escaped))
