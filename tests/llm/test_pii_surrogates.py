"""Test replacing PII with surrogate values. All names, addresses and numbers are synthetic."""

import hmac
import ipaddress
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from cabshare.llm import queries
from cabshare.llm.pii_entities import GIVEN_NAMES
from cabshare.llm.pii_surrogates import hmac_sha256, replace_personal_data
from cabshare.sources.tables import read_table
from tests.llm.corpus import index_by_id, documents, with_clashing_columns

PII_SAMPLES = [
    "Jo.Doe7@Mail.example.com",
    "jo.doe7@mail.example.com",
    "иван@почта.рф",
    "+1 (202) 555-0143",
    "202.555.0143",
    "+44 20 7946 0958",
    "4111 1111 1111 1111",
    "4111111111111111",
    "192.0.2.17",
    "000-12-3456",
    "DE00 1234 5678 9012 3456 78",
    "Anna Quill",
    "Peter Quill",
    "Dr. McTavish",
    "Ольга Петрова",
    "Иван Петров",
    "Ελένη Παππά",
    "فاطمة",
    "يوسف",
    "민수@회사.kr",
    "さくら@カイシャ.jp",
    "+442079460958",
    "+44 (0)20 7946 0958",
    "+35315550143",
    "192.000.002.017",
    "GB00 TEST 1234 5678 9012 34",
    "GB00TEST12345678901234",
]
TEXT_WITHOUT_PII = "Version 1.2.3.4.5 of 2010-01-02 costs 3.14159265358979323 in New York; id 999.1.1.1, a@b."


def run_pii_replacement(spark, texts: list, key: str = "key") -> list:
    result = index_by_id(replace_personal_data(documents(spark, texts), key))
    return [result[i].text for i in range(len(texts))]


def shape(text: str) -> str:
    for pattern, placeholder in [
        ("[a-z]", "a"),
        ("[A-Z]", "A"),
        (r"\d", "9"),
        ("[а-я]", "я"),
    ]:
        text = re.sub(pattern, placeholder, text)
    return text


@pytest.fixture(scope="module")
def new(spark) -> dict[str, str]:
    texts = run_pii_replacement(
        spark, [f"see {mention}, twice: {mention}" for mention in PII_SAMPLES]
    )
    surrogates = [re.fullmatch(r"see (.+), twice: \1", text)[1] for text in texts]
    return dict(zip(PII_SAMPLES, surrogates, strict=True))


def test_replaces_values_and_preserves_format(new):
    assert all(new[mention] != mention for mention in PII_SAMPLES)
    for mention in [*PII_SAMPLES[:8], *PII_SAMPLES[9:11], "Dr. McTavish"]:
        assert shape(new[mention]) == shape(mention)
    assert new["+44 20 7946 0958"].startswith("+44 ") and new["иван@почта.рф"].endswith(
        ".рф"
    )
    ipaddress.IPv4Address(new["192.0.2.17"])
    digits = list(map(int, new["4111111111111111"]))
    assert digits[0] == 4
    assert (
        sum(digits[1::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[::2])
    ) % 10 == 0


def test_variants_of_same_entity_get_consistent_surrogates(new):
    assert new["Jo.Doe7@Mail.example.com"].lower() == new["jo.doe7@mail.example.com"]
    assert re.sub(r"\D", "", new["+1 (202) 555-0143"])[1:] == new[
        "202.555.0143"
    ].replace(".", "")
    assert new["4111 1111 1111 1111"].replace(" ", "") == new["4111111111111111"]
    assert new["Anna Quill"].split()[1] == new["Peter Quill"].split()[1] != "Quill"


def test_numeric_surrogates_are_consistent_across_separators_and_padding(new):
    assert new["+442079460958"] == new["+44 20 7946 0958"].replace(" ", "")
    assert new["+44 (0)20 7946 0958"].replace("(0)", "") == new["+44 20 7946 0958"]
    assert new["+35315550143"].startswith("+353")
    assert new["192.000.002.017"] == new["192.0.2.17"]
    assert (
        new["GB00 TEST 1234 5678 9012 34"].replace(" ", "")
        == new["GB00TEST12345678901234"]
    )


def test_numeric_surrogates_are_valid_for_their_entity_type(spark):
    templates = [
        "(202) 555-01{:02}",
        "000-12-34{:02}",
        "192.0.2.{}",
        "GB00TEST123456789012{:02}",
    ]
    rows = [
        " or ".join(template.format(n) for template in templates) for n in range(100)
    ]
    for original, text in zip(rows, run_pii_replacement(spark, rows), strict=True):
        phone, ssn, ip_address, iban = text.split(" or ")
        assert shape(text) == shape(original)
        assert re.fullmatch(r"\([2-9]\d\d\) [2-9]\d\d-\d{4}", phone)
        assert re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-\d{4}", ssn)
        ipaddress.IPv4Address(ip_address)
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )


def test_ip_surrogates_use_more_digits_when_same_width_addresses_are_exhausted(spark):
    addresses = [".".join(octets) for octets in product("123456789", repeat=4)]
    surrogates = run_pii_replacement(spark, addresses)
    assert len(set(map(ipaddress.IPv4Address, surrogates))) == len(addresses)
    assert not set(surrogates) & set(addresses)


def test_email_surrogates_preserve_unicode_script(new):
    assert re.fullmatch("[가-힣]{2}@[가-힣]{2}[.]kr", new["민수@회사.kr"])
    assert re.fullmatch("[ぁ-ん]{3}@[ァ-ン]{4}[.]jp", new["さくら@カイシャ.jp"])


def test_name_surrogates_preserve_gender_and_script(new):
    for name, group in [
        ("Anna Quill", ("latin", "female")),
        ("Peter Quill", ("latin", "male")),
        ("Ольга Петрова", ("cyrillic", "female")),
        ("Иван Петров", ("cyrillic", "male")),
        ("Ελένη Παππά", ("greek", "female")),
        ("فاطمة", ("arabic", "female")),
        ("يوسف", ("arabic", "male")),
    ]:
        assert new[name].split()[0] in set(GIVEN_NAMES[group]) - {name.split()[0]}
    assert re.fullmatch("[А-Я][а-я]+ов", new["Иван Петров"].split()[1])
    assert new["Ольга Петрова"].split()[1] == new["Иван Петров"].split()[1] + "а"
    assert re.fullmatch("[Α-Ω][α-ω]+ά", new["Ελένη Παππά"].split()[1])


def test_name_mentions_match_full_name_and_surrogates_depend_on_key(spark, new):
    text = "Quill called. Anna Quill met Mr. Quill; ANNA QUILL signed with a quill."
    given_name, surname = new["Anna Quill"].split()
    expected = f"{surname} called. {given_name} {surname} met Mr. {surname}; {new['Anna Quill'].upper()}"
    assert run_pii_replacement(spark, [text]) == [f"{expected} signed with a quill."]
    assert run_pii_replacement(spark, [PII_SAMPLES[1]], key="other") != [
        new[PII_SAMPLES[1]]
    ]


def test_surrogates_do_not_collide_in_small_value_space(spark, tiny_limits):
    addresses = [f"{digit}@{vowel}.io" for digit in "01234567" for vowel in "aeiou"]
    surrogates = run_pii_replacement(spark, addresses)
    assert len(set(surrogates)) == len(addresses) and not set(surrogates) & set(
        addresses
    )


def test_hmac_sha256_matches_stdlib(spark):
    for key in ("k", "long" * 20):
        digest = spark.range(1).select(hmac_sha256(key, F.lit("é"))).first()[0]
        assert digest == hmac.digest(key.encode(), "é".encode(), "sha256").hex()


def test_query_replaces_only_pii(spark, corpus_dir):
    pii_regex = re.compile(
        r"\w[\w.]*@[\w.]+\w|\+1 \(\d+\) \d+-\d+|\b\d{16}\b|\d+\.\d+\.\d+\.\d+"
    )
    result = index_by_id(queries.pii_surrogates(spark, corpus_dir))
    pairs = set()
    for doc in read_table(spark, corpus_dir, "documents").collect():
        text = result[doc.doc_id].text
        assert pii_regex.split(text) == pii_regex.split(doc.text)
        pairs.update(
            zip(pii_regex.findall(doc.text), pii_regex.findall(text), strict=True)
        )
    originals, surrogates = map(set, zip(*pairs, strict=True))
    assert (
        len(originals) == len(surrogates) == len(pairs) and not originals & surrogates
    )


def test_handles_edge_case_rows_and_empty_tables(spark, new):
    mention = PII_SAMPLES[1]
    texts = [
        None,
        "",
        TEXT_WITHOUT_PII,
        mention,
        mention,
        "plain",
        mention,
        f"{'x' * 30} {mention} " * 20_000,
    ]
    ids = [0, 1, 2, 3, 3, 3, None, 4]
    result = replace_personal_data(
        with_clashing_columns(documents(spark, texts, ids)), "key"
    )
    expected = [
        (
            doc_id,
            text and text.replace(mention, new[mention]),
            (text or "").count(mention),
        )
        for doc_id, text in zip(ids, texts, strict=True)
    ]
    assert Counter(row[:3] for row in result.collect()) == Counter(expected)
    assert replace_personal_data(documents(spark, []), "key").collect() == []
