"""Detect personally identifiable information (PII) in text using Spark column expressions."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

GivenNames = Mapping[tuple[str, str], Sequence[str]]

# Common given names that are not also ordinary words, keyed by script and typical gender.
GIVEN_NAMES: GivenNames = {
    ("latin", "female"): (
        "Alice Amanda Anna Barbara Camille Carmen Catherine Charlotte Claire Claudia Elizabeth "
        "Emily Emma Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía "
        "Margaret Maria María Marie Mary Monika Nancy Olivia Patricia Sabine Sarah Sophie Susan"
    ).split(),
    ("latin", "male"): (
        "Ahmed Andrew Antonio Carlos Charles Daniel David Diego Edward François George Hans Henry "
        "Jacques James Javier John José Joseph Juan Jürgen Klaus Louis Luis Matthew Michael Miguel "
        "Nicolas Pablo Paul Pedro Peter Pierre Richard Robert Stefan Thomas William"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία".split(),
    ("greek", "male"): "Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
    ("arabic", "female"): "خديجة زينب عائشة فاطمة مريم".split(),
    ("arabic", "male"): "إبراهيم إسماعيل محمد مصطفى يوسف".split(),
}

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"

# Order matters: if two patterns match at the same position, the first takes precedence.
_PII_PATTERNS = {
    "email": r"[\p{L}\d_][\p{L}\d._%+-]{0,255}+@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,24}",
    "ip": rf"(?<!\d\.)(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}(?!\.\d)",
    "iban": r"[A-Z]{2}\d{2} ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "card": r"(?<!\d\.)\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d)(?:[ .-]?\d){6,12}"
    ),
}
_ANY_PII_PATTERN = "|".join(_PII_PATTERNS.values())
_START = r"(?<![\p{L}\d_])"
_END = r"(?![\p{L}\d])"
_TITLE_PATTERN = r"(?:Mr|Mrs|Ms|Mx|Miss|Dr|Prof|Herr|Frau|Mme|Mlle|Sr|Sra|Srta)\.? "
_NAME_PATTERN = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}\p{L}{0,30}+(?:-\p{Lu}\p{L}{1,30}+)?"
_CASELESS_NAME_PATTERN = r"\p{Lo}[\p{Lo}\p{M}]*+"

# Gendered family name suffixes in Slavic languages and Greek.
GENDERED_SUFFIX_PATTERN = (
    r"(?<=\p{L}{2})(?:[оеё]ва?|ина?|ск(?:ий|ая)|[οό]ς|ο[υύ]|[ηήαά]ς?|sk[ia]|ov[aá]?)$"
)

# Lists the one- and two-digit country calling codes (ITU-T E.164). All others have three digits.
_CALLING_CODE_PATTERN = (
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
)


class PiiDetector:
    """Detects structured PII by regex, and person names by a known given name or a title.

    Capitalization determines which subsequent words are part of a name, so only the given name is
    detected in caseless scripts.
    """

    def __init__(self, given_names: GivenNames):
        self.given = sorted({name for names in given_names.values() for name in names})
        given_pattern = "|".join(map(re.escape, self.given)) or "(?!)"
        person_pattern = rf"(?:{_TITLE_PATTERN}{_NAME_PATTERN}|(?:{given_pattern}){_END})(?: \p{{Lu}}\.)?(?: {_NAME_PATTERN}){{0,2}}"
        self.people = rf"(?=[\p{{Lu}}\p{{Lo}}]){_START}{person_pattern}{_END}"

    def names_in(self, text: Column) -> Column:
        """Return the distinct person name tokens in ``text`` as a regex alternation."""
        full_names = F.concat_ws(" ", F.regexp_extract_all(text, F.lit(self.people), 0))
        without_titles = F.regexp_replace(full_names, rf"\b{_TITLE_PATTERN}", "")
        name_tokens = F.regexp_extract_all(
            without_titles, F.lit(f"{_NAME_PATTERN}|{_CASELESS_NAME_PATTERN}"), 0
        )
        return F.concat_ws("|", F.sort_array(F.array_distinct(name_tokens), asc=False))

    def mention_pattern(self, names: Column) -> Column:
        """Build a regex matching all structured PII and ``names``, even standalone or in uppercase."""
        name_variants = F.when(names != "", F.concat_ws("|", names, F.upper(names)))
        alternatives = F.concat_ws("|", F.lit(_ANY_PII_PATTERN), name_variants)
        return F.concat(F.lit(f"{_START}(?:"), alternatives, F.lit(f"){_END}"))

    def may_hold_shape(self, text: Column) -> Column:
        """Return a cheap prefilter for structured PII that has no false negatives."""
        return text.rlike(r"[@\d]")

    def kind_of(self, mention: Column) -> Column:
        """Classify a mention as 'given', 'family' or a key of ``_PII_PATTERNS``."""
        given_name_case = F.when(
            F.lower(mention).isin([name.lower() for name in self.given]), "given"
        )
        return reduce(
            lambda acc, kind: acc.when(
                mention.rlike(f"^(?:{_PII_PATTERNS[kind]})$"), kind
            ),
            _PII_PATTERNS,
            given_name_case,
        ).otherwise("family")


def normalize_mention(kind: Column, mention: Column) -> Column:
    """Normalize case and strip separators, zero padding, country code and gendered suffix."""
    national_number = F.regexp_replace(
        mention, rf"^(?:{_CALLING_CODE_PATTERN}(?:[ .-]?\(0\))?|1[ .(-])", ""
    )
    return (
        F.when(kind.isin("email", "given"), F.lower(mention))
        .when(kind == "ip", F.regexp_replace(mention, r"\b0+(?=\d)", ""))
        .when(kind == "iban", F.regexp_replace(mention, r"^.{4}|\D", ""))
        .when(
            kind == "family",
            F.regexp_replace(F.lower(mention), GENDERED_SUFFIX_PATTERN, ""),
        )
        .otherwise(F.regexp_replace(national_number, r"\D", ""))
    )
