"""Detection rules and format-preserving surrogate generators for each kind of PII.

Every mention has a normalised ``value`` that is independent of formatting, such as the digits of a
number or a lowercased address. Surrogates are generated per value and then formatted to match each
mention's original text (``written``).
"""

from __future__ import annotations

import hmac
import re
import string
from collections.abc import Callable, Collection
from dataclasses import dataclass
from random import Random
from typing import NamedTuple

from cardwarden.llm.person_names import (
    LETTERS,
    NAME_PREFILTER_PATTERN,
    find_names,
    generate_surrogate_name,
    script_of,
)

# From this attempt on, allow longer surrogates, since short formats can run out of unique values.
FORMAT_ATTEMPTS = 32


class Mention(NamedTuple):
    start: int
    end: int
    kind: str
    value: str
    gender: str = "unknown"


def _extract_digits(written: str) -> str:
    return re.sub(r"\D", "", written)


def _randomise_characters(value: str, random: Random) -> str:
    """Randomise ASCII letters and digits within their class, keeping hex values hexadecimal."""
    num_letters = 6 if all(c in string.hexdigits for c in value if c.isalpha()) else 26
    char_classes = (
        string.digits,
        string.ascii_lowercase[:num_letters],
        string.ascii_uppercase[:num_letters],
    )
    return "".join(
        random.choice(next((x for x in char_classes if c in x), c)) for c in value
    )


def _randomise_pronounceable(value: str, random: Random) -> str:
    def get_candidates(character: str) -> str:
        if not character.isalpha():
            return string.digits if character.isdigit() else character
        vowels, consonants = LETTERS[script_of(character)]
        return vowels if character in vowels else consonants

    return "".join(random.choice(get_candidates(character)) for character in value)


def luhn_remainder(digits: str) -> int:
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(number, 10)) for number in weighted) % 10


def iban_remainder(iban: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _generate_email(value: str, random: Random, longer: bool) -> str:
    prefix, dot, tld = value.rpartition(".")
    return _randomise_pronounceable("baba" * longer + prefix, random) + dot + tld


def _generate_card_number(value: str, random: Random, longer: bool) -> str:
    """Generate a number with the same network digit that is Luhn-valid iff the original is."""
    body = value[0] + _randomise_characters(value[1:-1], random)
    return body + str((luhn_remainder(value) - luhn_remainder(body + "0")) % 10)


def _generate_iban(value: str, random: Random, longer: bool) -> str:
    country = value[:2]
    account = _randomise_characters(value[4:], random)
    return f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}"


def _generate_number(value: str, random: Random, longer: bool) -> str:
    return random.choice("2345678") + _randomise_characters(
        value[1:] + "00" * longer, random
    )


def _generate_ipv4(value: str, random: Random, longer: bool) -> str:
    range_by_width = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
    octet_ranges = (
        range(256) if longer else range_by_width[len(octet)]
        for octet in value.split(".")
    )
    return ".".join(str(random.choice(choices)) for choices in octet_ranges)


def _generate_token(value: str, random: Random, longer: bool) -> str:
    prefix = re.match(f"(?:{TOKEN_PREFIXES})?", value)[0]
    return prefix + _randomise_characters(
        value[len(prefix) :] + "0000" * longer, random
    )


def _match_case(written: str, surrogate: str) -> str:
    if written.isupper():
        return surrogate.upper()
    return surrogate.capitalize() if written[0].isupper() else surrogate


def _match_case_per_character(written: str, surrogate: str) -> str:
    """Copy the case of each character, or match the overall case if the lengths differ."""
    if written.isupper() or len(written) != len(surrogate):
        return _match_case(written, surrogate)
    return "".join(
        new.upper() if old.isupper() else new for old, new in zip(written, surrogate)
    )


def _preserve_line_breaks(written: str, surrogate: str) -> str:
    characters = iter(surrogate)
    return re.sub(
        f"({_LINE_BREAK_PATTERN})|.",
        lambda match: match[1] or next(characters),
        written,
    )


def _preserve_separators(written: str, surrogate: str) -> str:
    """Replace the trailing alphanumerics with the surrogate, keeping separators and any prefix."""
    remaining = list(surrogate)
    reversed_chars = [
        remaining.pop() if c.isalnum() and remaining else c for c in reversed(written)
    ]
    prefix_length = len(written) - len(written.lstrip("+("))
    formatted = "".join(reversed(reversed_chars))
    return formatted[:prefix_length] + "".join(remaining) + formatted[prefix_length:]


def _extract_national_number(written: str) -> str:
    """Return up to the last ten digits, after removing any delimited country code."""
    return _extract_digits(re.sub(r"^\+\d{1,3}(?=\D)", "", written))[-10:]


@dataclass(frozen=True)
class PiiKind:
    """Detection and replacement rules for one kind of PII.

    ``cue`` is a simpler prefilter regex, without lookaround, that matches any text ``pattern``
    matches. If ``pattern`` has capture groups, the group that matched is the mention.
    """

    cue: str
    pattern: str
    invent: Callable[[str, Random, bool], str]
    value: Callable[[str], str] = str
    write: Callable[[str, str], str] = lambda written, surrogate: surrogate
    accepts: Callable[[str], bool] = bool


# Prefixes of JWTs and of access keys for widely used services.
TOKEN_PREFIXES = (
    "AKIA|ASIA|AIza|eyJ|gh[opsu]_|glpat-|sk-|[ps]k_(?:live|test)_|xox[abp]-"
)
_SECRET_NAME_PATTERN = (
    "(?i:token|secret|passw(?:or)?d|(?:api|access|private|secret)[_-]?key)"
)
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET_PATTERN = "[0-9A-Fa-f]{1,4}"
_LINE_BREAK_PATTERN = r"\s|\\[nr]"
_PASSPORT_PATTERN = "(?i:passport|паспорт)"
_BEFORE = r"(?a)(?<!\w)(?<!\d[.-])"
_AFTER = r"(?!\w|\.\d)"

# Overlapping mentions are resolved by earliest start, then longest match, then the order below.
PII_KINDS = {
    "email": PiiKind(
        r"[^\s]@[^\s]",
        r"(?<![\w%+-])[\w%+-][\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}",
        _generate_email,
        str.lower,
        _match_case_per_character,
    ),
    "private_key": PiiKind(
        "PRIVATE KEY-----",
        rf"PRIVATE KEY-----((?:[A-Za-z0-9+/=]|{_LINE_BREAK_PATTERN})++)(?=-----END)",
        lambda value, random, longer: _randomise_characters(value, random),
        lambda written: re.sub(_LINE_BREAK_PATTERN, "", written),
        _preserve_line_breaks,
        lambda value: sum(map(str.isalnum, value)) >= 32,
    ),
    "secret": PiiKind(
        rf"""{_SECRET_NAME_PATTERN}["']? *[:=]|Bearer |(?:{TOKEN_PREFIXES})[\w-]{{16}}""",
        rf"""(?a)(?:{_SECRET_NAME_PATTERN}["']? {{0,8}}[:=] {{0,8}}["']?|Bearer )"""
        r"([\w+/-][\w.+/=-]{6,}[\w=])"
        r"|(?<![\w-])(eyJ[\w-]{16,}+(?:\.[\w-]{8,}+){1,4})"
        rf"|(?<![\w-])((?:{TOKEN_PREFIXES})[\w-]{{16,}})",
        _generate_token,
        accepts=lambda value: bool(
            re.search(r"\d|[A-Z]{16}|(?:[a-z]{1,3}[A-Z]+){4}", value)
        ),
    ),
    "iban": PiiKind(
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}",
        _BEFORE + r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?!\w)",
        _generate_iban,
        lambda written: written.replace(" ", ""),
        _preserve_separators,
        lambda value: iban_remainder(value) == 1,
    ),
    # Accept 16-digit numbers that fail the Luhn check, since a mistyped number is still PII.
    "card": PiiKind(
        r"\d{4}[ -]?\d{4}",
        _BEFORE
        + r"(?:\d{15,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})"
        + _AFTER,
        _generate_card_number,
        _extract_digits,
        _preserve_separators,
        lambda value: len(value) == 16 or luhn_remainder(value) == 0,
    ),
    "national_id": PiiKind(
        r"\d-\d\d-\d{4}",
        _BEFORE + r"\d{3}-\d\d-\d{4}" + _AFTER,
        _generate_number,
        _extract_digits,
        _preserve_separators,
    ),
    # Passport numbers have no distinctive format, so require a preceding passport keyword.
    "passport": PiiKind(
        _PASSPORT_PATTERN,
        _PASSPORT_PATTERN
        + r"[^\d\n]{0,20}?(?<!\w)([0-9]{2} ?[0-9]{2} [0-9]{6}|[A-Z]{0,2}[0-9]{7,10})\b",
        lambda value, random, longer: _randomise_characters(
            value + "00" * longer, random
        ),
        lambda written: written.replace(" ", ""),
        _preserve_separators,
    ),
    "ipv4": PiiKind(
        r"\d\.\d+\.\d+\.\d",
        _BEFORE + rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}" + _AFTER,
        _generate_ipv4,
    ),
    "ipv6": PiiKind(
        "[0-9A-Fa-f]{4}:[0-9A-Fa-f:]",
        r"(?<![\w:])[0-9A-Fa-f]{4}"
        rf"(?:(?::{_HEXTET_PATTERN}){{7}}|(?::{_HEXTET_PATTERN}){{0,5}}:(?::{_HEXTET_PATTERN}){{1,6}})(?![\w:])",
        _generate_token,
        str.lower,
        _match_case,
        lambda value: any(map(str.isdigit, value)),
    ),
    "phone": PiiKind(
        r"\+\d|\d{3}[.-]\d{4}|\(\d{3}\)|\d{3}-\d\d-\d\d",
        _BEFORE
        + r"(?:(?:\+\d{1,3}[ .-]?|1[.-])?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}"
        + r"|8(?: ?\(\d{3}\) ?|[ -]\d{3}[ -])\d{3}-\d\d-\d\d"
        + r"|\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ -]?\d){7,12}?(?![ -]\d{1,4}\b(?!\.\d)))"
        + _AFTER,
        _generate_number,
        _extract_national_number,
        _preserve_separators,
    ),
}
PREFILTER_PATTERNS = {
    **{name: kind.cue for name, kind in PII_KINDS.items()},
    "name": NAME_PREFILTER_PATTERN,
}


def find_mentions(
    text: str, candidate_kinds: Collection[str] = PREFILTER_PATTERNS
) -> list[Mention]:
    """Return the non-overlapping mentions of ``candidate_kinds``, ordered by position."""
    candidates = []
    for name, kind in PII_KINDS.items():
        for match in re.finditer(kind.pattern, text) if name in candidate_kinds else ():
            group = match.lastindex or 0
            if kind.accepts(value := kind.value(match[group])):
                candidates.append(Mention(*match.span(group), name, value))
    for start, end, name, gender in (
        find_names(text) if "name" in candidate_kinds else ()
    ):
        candidates.append(Mention(start, end, name, text[start:end].lower(), gender))
    mentions = []
    for mention in sorted(
        candidates, key=lambda mention: (mention.start, -mention.end)
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def invent(secret: bytes, kind: str, value: str, gender: str, attempt: int) -> str:
    """Generate a deterministic surrogate from the secret, the entity and the attempt number."""
    random = Random(hmac.digest(secret, f"{kind}:{attempt}:{value}".encode(), "sha256"))
    if kind in PII_KINDS:
        return PII_KINDS[kind].invent(value, random, attempt >= FORMAT_ATTEMPTS)
    return generate_surrogate_name(value, kind, gender, attempt, random)


def format_surrogate(kind: str, written: str, surrogate: str) -> str:
    """Format the surrogate to match the original text, ``written``."""
    return (PII_KINDS[kind].write if kind in PII_KINDS else _match_case)(
        written, surrogate
    )
