"""All names, addresses, numbers and credentials in these tests are synthetic."""

from __future__ import annotations

import ipaddress
import re

import pytest

from cardwarden.llm import tasks
from cardwarden.llm.person_names import GENDER_BY_NAME, script_of
from cardwarden.llm.personal_data import (
    PREFILTER_PATTERNS,
    find_mentions,
    iban_remainder,
    luhn_remainder,
)
from cardwarden.llm.surrogates import (
    SECRET_CONFIG_KEY,
    get_surrogate_secret,
    pseudonymised_documents,
    replace_personal_data,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    read_sample_rows,
)
from tests.support import to_multiset

SECRET = b"made up"
PII_MENTIONS = [
    ("email", "jo.doe+x7@mail.example.com"),
    ("email", "почта@пример.рф"),
    ("email", "Al.McQuill@Example.org"),
    ("phone", "(212) 555 0142"),
    ("phone", "8 (900) 000-33-44"),
    ("phone", "8-900-000-55-66"),
    ("phone", "+1 (017) 555-0113"),
    ("phone", "212-555-0100"),
    ("phone", "+44 20 7946 0958"),
    ("phone", "+7 900 000-11-22"),
    ("phone", "+4930000000001"),
    ("card", "4111 1111 1111 1111"),
    ("card", "1234567812345678"),
    ("card", "3782-822463-10005"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("national_id", "000-12-3456"),
    ("ipv4", "192.0.2.17"),
    ("ipv6", "2001:db8::8a2e:370:7334"),
    ("secret", "AKIA" + "MADEUPFORTEST000"),
    ("secret", "ghp_" + "madeUp0" * 5),
    (
        "secret",
        ".".join(["eyJ" + "madeUp1" * 3, "eyJ" + "madeUp2" * 2, "madeUp3_" * 4]),
    ),
]
NON_PII_TEXTS = [
    "A passport costs 130 in 2024. Order 0000 123456 (120) has 8 900 000 parts.",
    "-----BEGIN PRIVATE KEY-----\nyours goes here\n-----END PRIVATE KEY-----",
    "Version 2.0, released 2024-02-28 at 10:30:15, build 1.2.3.4.5 of 1234567890123.",
    "The token = something, a password: optional, and 300.1.1.1 or 1 000 000 more.",
    "Licensed under the Apache License. Anna went home. std::vector and face::bead @ noon",
]


def collect_surrogates(
    spark, texts: list[str], secret: bytes = SECRET
) -> list[list[str]]:
    """Pseudonymise the texts and return the surrogate values in each."""
    rows = (
        replace_personal_data(create_documents_df(spark, enumerate(texts)), secret)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [row.text[span.start : span.end] for span in row.surrogates] for row in rows
    ]


def shape(text: str) -> str:
    for pattern, symbol in [
        ("[a-z]", "a"),
        ("[A-Z]", "A"),
        ("[а-я]", "я"),
        (r"\d", "9"),
    ]:
        text = re.sub(pattern, symbol, text)
    return text


@pytest.mark.parametrize(("kind", "written"), PII_MENTIONS)
@pytest.mark.parametrize("around", ["{}", "see {}.", "(é {}) x", "{}### 198.51.100.7"])
def test_detects_full_mention_span(kind, written, around):
    text = around.format(written)
    mention = find_mentions(text)[0]
    assert (mention.kind, text[mention.start : mention.end]) == (kind, written)
    assert re.search(PREFILTER_PATTERNS[kind], text)


@pytest.mark.parametrize(
    ("text", "parts"),
    [
        ("ask Prof. Dr. Zeno O'Quill today", ["zeno", "o'quill"]),
        ("Клиент Тестова Анна Петровна, да", ["тестова", "анна", "петровна"]),
        ("подпись: Пробов Иван.", ["пробов", "иван"]),
    ],
)
def test_detects_names_with_titles_or_surname_first(text, parts):
    assert [mention.value for mention in find_mentions(text)] == parts
    assert re.search(PREFILTER_PATTERNS["name"], text)


@pytest.mark.parametrize("text", NON_PII_TEXTS)
def test_non_pii_text_has_no_mentions(text):
    assert find_mentions(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        *["a", "a.", "a@", "1", "1 ", "+1", "token=", "Anna ", "abcd:", "sk-"],
        *["eyJ", "passport ", "PRIVATE KEY-----a"],
    ],
)
def test_scans_long_repetitive_text_in_linear_time(unit):
    find_mentions(unit * 30_000)


def test_surrogates_preserve_format_and_validity(spark):
    originals = [value for _, value in PII_MENTIONS] + ["0a1b2c3d4e5f"]
    (surrogates,) = collect_surrogates(
        spark, [" and ".join(originals[:-1]) + ' token = "0a1b2c3d4e5f"']
    )
    assert list(map(shape, surrogates)) == list(map(shape, originals))
    assert not set(surrogates) & set(originals)
    mapping = dict(zip(originals, surrogates))
    assert luhn_remainder(mapping["4111 1111 1111 1111"].replace(" ", "")) == 0
    assert iban_remainder(mapping["DE89 3704 0044 0532 0130 00"].replace(" ", "")) == 1
    assert mapping["+44 20 7946 0958"].startswith("+44 ") and int(
        mapping["0a1b2c3d4e5f"], 16
    )
    assert all(
        ipaddress.ip_address(mapping[value])
        for kind, value in PII_MENTIONS
        if "ipv" in kind
    )


def test_private_key_surrogate_is_consistent_across_line_endings(spark):
    lines = ["", "madeUp+0" * 8, "notAKey/1" * 3 + "==", ""]
    bodies = [line_break.join(lines) for line_break in ("\n", "\r\n", "\\n")]
    texts = [
        f"-----BEGIN RSA PRIVATE KEY-----{b}-----END RSA PRIVATE KEY-----"
        for b in bodies
    ]
    (lf,), (crlf,), (escaped,) = collect_surrogates(spark, texts)
    assert shape(lf) == shape(bodies[0]) and "madeUp" not in lf and "notAKey" not in lf
    assert lf.split("\n") == crlf.split("\r\n") == escaped.split("\\n")


def test_replaces_passport_number_after_keyword(spark):
    texts = [
        "Паспорт: 0000 123456.",
        "по паспорту № 00 00 123456",
        "Passport no. XZ0000001, seen",
    ]
    (first,), (second,), (third,) = collect_surrogates(spark, texts)
    assert list(map(shape, [first, second, third])) == [
        "9999 999999",
        "99 99 999999",
        "AA9999999",
    ]
    assert first.replace(" ", "") == second.replace(" ", "") != "0000123456"


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Maria Quill met Mr. John Vance. Later Ms Quill thanked John, and VANCE left.",
        "Ольга Тестова и Иван Петрович Пробов; Ελένη Δοκιμίδου",
    ]
    latin, non_latin = collect_surrogates(spark, texts)
    maria, quill, john, vance = latin[:4]
    assert latin[4:] == [quill, john, vance.upper()] and len(set(latin[:4])) == 4
    assert [
        GENDER_BY_NAME[name.lower()]
        for name in (maria, john, non_latin[0], non_latin[2], non_latin[5])
    ] == ["female", "male", "female", "male", "female"]
    assert list(map(script_of, non_latin)) == ["cyrillic"] * 5 + ["greek"] * 2
    assert non_latin[1].endswith("ова") and non_latin[4].endswith("ов")
    assert not any(name in " ".join(texts) for name in latin + non_latin)


def test_entity_gets_same_surrogate_across_formats(spark):
    texts = [
        "+1 (212) 555-0100, Jo@Example.com, 4111-1111-1111-1111",
        "212.555.0100, JO@EXAMPLE.COM, 4111111111111111",
    ]
    first, second = (
        [re.sub(r"\W", "", s).lower()[-10:] for s in row]
        for row in collect_surrogates(spark, texts)
    )
    assert first == second
    assert collect_surrogates(spark, texts[:1]) != collect_surrogates(
        spark, texts[:1], b"another secret"
    )


def test_resolves_collisions_in_small_value_spaces(spark):
    addresses = [".".join(f"{n:04d}".replace("0", "9")) for n in range(1111, 6000)]
    names = [name.capitalize() for name in GENDER_BY_NAME]
    address_surrogates, name_surrogates = collect_surrogates(
        spark, [" ".join(addresses), ", ".join(f"{name} Quill" for name in names)]
    )
    for originals, surrogates in [
        (addresses, address_surrogates),
        (names, name_surrogates[::2]),
    ]:
        pairs = set(zip(originals, surrogates, strict=True))
        assert len(pairs) == len(set(originals)) == len(set(surrogates))
        assert not set(originals) & set(surrogates)


def test_handles_edge_case_rows(spark):
    pii_rows = [
        (None, "to a@example.com"),
        (4, "to a@example.com"),
        (4, "to a@example.com"),
    ]
    docs_df = create_documents_df(
        spark, [*EDGE_CASE_ROWS, *pii_rows, (9, f"{LONG_TEXT} a@example.com")]
    )
    result_df = replace_personal_data(docs_df, SECRET, spans_column=None)
    assert result_df.dtypes == docs_df.dtypes
    surrogate = (
        result_df.filter("doc_id = 9").first().text.removeprefix(f"{LONG_TEXT} ")
    )
    assert surrogate != "a@example.com"
    assert to_multiset(result_df) == to_multiset(
        (doc_id, text and text.replace("a@example.com", surrogate), *rest)
        for doc_id, text, *rest in docs_df.collect()
    )


def test_each_plan_has_at_most_one_arrow_udf_node(spark, monkeypatch):
    def spy_materialize(df, path=None):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        udf_node_counts.append(plan.count("ArrowEvalPython"))
        return materialize(df, path)

    materialize = tasks.materialize
    udf_node_counts = []
    monkeypatch.setattr(tasks, "materialize", spy_materialize)
    spy_materialize(
        replace_personal_data(
            create_documents_df(spark, [(1, "to a@example.com")]), SECRET
        )
    )
    assert max(udf_node_counts) == 1


def test_empty_input_returns_no_rows(spark):
    assert replace_personal_data(create_documents_df(spark, []), SECRET).isEmpty()


def test_warns_when_secret_is_missing(spark, caplog):
    session = spark.newSession()
    session.conf.set(SECRET_CONFIG_KEY, "made up")
    assert get_surrogate_secret(session) == SECRET and not caplog.text
    assert get_surrogate_secret(spark) != SECRET and SECRET_CONFIG_KEY in caplog.text


def test_replaces_only_pii_in_sample_data(spark, medium_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d{3}-\d{4}|\d{16}|\d+(?:\.\d+){3}|[0-9a-f]{40}|AKIA\w+|ghp_\w+"
    )
    texts = dict(read_sample_rows(medium_dir, "doc_id", "text"))
    for row in pseudonymised_documents(spark, medium_dir).collect():
        original = texts.pop(row.doc_id)
        pii_values = pii_pattern.findall(original)
        assert not any(value in row.text for value in pii_values)
        assert (row.n_surrogates, row.text == original) == (
            len(pii_values),
            not pii_values,
        )
    assert not texts
