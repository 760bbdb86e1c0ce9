"""Detect person names and generate surrogates with the same gender and script."""

from __future__ import annotations

import re
from collections.abc import Iterator
from random import Random

# Common given names, by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """alice amanda amelia angela anna barbara camille carmen charlotte claire
        claudia elena elizabeth emily emma fatima francesca greta hannah helen ingrid isabel jane
        jennifer jessica julia karen laura linda lisa lucia margaret maria marie mary monika nancy
        nathalie olivia patricia petra priya rachel sabine sarah sofia sophie susan ursula""",
    (
        "latin",
        "male",
    ): """ahmed alejandro alexander andrew anthony antonio bob carlos charles daniel
        david diego edward francisco george giovanni hans henry jacques james javier john jorge
        joseph josé juan jürgen kevin klaus louis luis manuel matthew michael miguel nicolas oliver
        pablo paul pedro peter philippe pierre richard robert stefan thomas william wolfgang""",
    (
        "cyrillic",
        "female",
    ): """анастасия анна валентина вера галина дарья екатерина елена ирина
        ксения людмила марина мария наталья ольга полина светлана софья татьяна юлия""",
    (
        "cyrillic",
        "male",
    ): """александр алексей андрей борис василий виктор владимир дмитрий евгений
        иван игорь максим михаил никита николай олег павел пётр сергей юрий""",
    (
        "greek",
        "female",
    ): "αικατερίνη αναστασία βασιλική γεωργία δήμητρα ειρήνη ελένη μαρία σοφία",
    (
        "greek",
        "male",
    ): "ανδρέας γεώργιος δημήτριος ιωάννης κωνσταντίνος νίκος πέτρος χρήστος",
}
GENDER_BY_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names.split()
}

# Honorifics and the gender each implies.
TITLES = {
    **dict.fromkeys(
        ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Госпожа"], "female"
    ),
    **dict.fromkeys(["Mr", "Sir", "Herr", "Monsieur", "Señor", "Господин"], "male"),
    **dict.fromkeys(["Dr", "Prof"], "unknown"),
}

# Vowels and consonants, by script.
LETTERS = {
    "latin": ("aeiou", "bcdfghjklmnprstvz"),
    "cyrillic": ("аеиоу", "бвгдзклмнпрст"),
    "greek": ("αεηιο", "βγδθκλμνπρτ"),
}

# Suffixes for generated names as (female, male) pairs, by script and kind of name.
ENDINGS = {
    "latin": {"given_name": ("a", "o"), "family_name": ("er", "er")},
    "cyrillic": {"given_name": ("ина", "ий"), "family_name": ("ова", "ов")},
    "greek": {"given_name": ("ία", "ος"), "family_name": ("ίδου", "ίδης")},
}
FEMININE_FAMILY_ENDINGS = ("ова", "ева", "ёва", "ина", "вна", "ая", "ου", "η")

_UPPER = "A-ZÀ-ÖØ-ÞА-ЯЁΆ-Ω"
_LOWER = "a-zß-öø-ÿа-яёά-ώ"
_NAME_WORD_PATTERN = rf"(?:[{_UPPER}]['’]|Ma?c)?[{_UPPER}][{_LOWER}]{{1,30}}(?:-[{_UPPER}][{_LOWER}]{{1,30}})?"
_TITLE_PATTERN = "|".join(TITLES)
_GIVEN_NAME_PATTERN = "|".join(name.capitalize() for name in GENDER_BY_NAME)

# Allow one extra word after a patronymic, or when a title makes the name unambiguous.
_NAME_CONTINUATION_PATTERN = "(?:(?<=вич)|(?<=вна)|(?(title)|(?!)))"

# A name starts with a title or a known given name, followed by capitalised words. It may also
# start with a Russian family name, which is recognised by its suffix.
_LEADING_FAMILY_NAME_PATTERN = "[А-ЯЁ][а-яё]+(?:[оеё]ва?|ина?|ский|ская)"
NAME_PREFILTER_PATTERN = rf"(?:{_TITLE_PATTERN}|{_GIVEN_NAME_PATTERN}|{_LEADING_FAMILY_NAME_PATTERN})\.? [{_UPPER}]"
_NAME_PATTERN = re.compile(
    rf"\b(?:(?P<title>{_TITLE_PATTERN})\.? (?:(?:{_TITLE_PATTERN})\.? )?|(?=(?:{_GIVEN_NAME_PATTERN}) {_NAME_WORD_PATTERN}\b)"
    rf"|(?P<family>{_LEADING_FAMILY_NAME_PATTERN}) (?=(?:{_GIVEN_NAME_PATTERN})\b))"
    rf"(?P<words>(?:(?:{_GIVEN_NAME_PATTERN}) ){{0,2}}{_NAME_WORD_PATTERN}(?:{_NAME_CONTINUATION_PATTERN} {_NAME_WORD_PATTERN})?)\b"
)
_CAPITALISED_WORD_PATTERN = re.compile(
    rf"\b(?:{_NAME_WORD_PATTERN}|[{_UPPER}]{{2,31}})\b"
)


def script_of(word: str) -> str:
    initial = word[0]
    return (
        "cyrillic"
        if "Ѐ" <= initial <= "ӿ"
        else "greek" if "Ͱ" <= initial <= "Ͽ" else "latin"
    )


def find_names(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Yield (start, end, kind, gender) for every capitalised occurrence of a detected name part."""
    name_parts: dict[str, tuple[str, str]] = {}
    for match in _NAME_PATTERN.finditer(text):
        words = match["words"].lower().split()
        for index, word in enumerate(words):
            is_given_name = word in GENDER_BY_NAME or index == 0 and len(words) > 1
            gender = GENDER_BY_NAME.get(word) or TITLES.get(match["title"], "unknown")
            name_parts.setdefault(
                word,
                (
                    ("given_name", gender)
                    if is_given_name
                    else _classify_family_name(word)
                ),
            )
        if family_name := (match["family"] or "").lower():
            name_parts.setdefault(family_name, _classify_family_name(family_name))
    if name_parts:
        for match in _CAPITALISED_WORD_PATTERN.finditer(text):
            if classification := name_parts.get(match[0].lower()):
                yield *match.span(), *classification


def generate_surrogate_name(
    name: str, kind: str, gender: str, attempt: int, random: Random
) -> str:
    """Generate a surrogate for ``name``. Later attempts use longer names to avoid running out."""
    script = script_of(name)
    if gender == "unknown":
        gender = random.choice(["female", "male"])
    if kind == "given_name" and attempt < 4:
        return random.choice(GIVEN_NAMES[script, gender].split())
    vowels, consonants = LETTERS[script]
    num_syllables = 2 + attempt.bit_length() // 2
    stem = "".join(
        random.choice(consonants) + random.choice(vowels) for _ in range(num_syllables)
    )
    return stem + random.choice(consonants) + ENDINGS[script][kind][gender == "male"]


def _classify_family_name(word: str) -> tuple[str, str]:
    return "family_name", "female" if word.endswith(FEMININE_FAMILY_ENDINGS) else "male"
