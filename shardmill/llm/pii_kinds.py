"""PII kind definitions: the candidate pattern and labeller configuration for each kind.

The patterns use possessive quantifiers and lookbehinds so that they run in linear time and constant
stack space on character runs of any length.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    isnotnull,
    length,
    lit,
    regexp_replace,
    reverse,
    substr,
    substring,
    transform,
    translate,
    when,
)

from shardmill.llm.columns import find_matches

Test = Callable[[Column], Column]

# Common given names in English, German, French and Spanish, one line per language.
GIVEN_NAMES = """
    James John Robert Michael William David Richard Thomas Mary Patricia Jennifer Linda Elizabeth Susan Sarah Jane
    Peter Hans Klaus Wolfgang Jürgen Stefan Andreas Lukas Anna Ursula Monika Petra Sabine Julia Katharina
    Jean Pierre Michel Philippe Alain Nicolas François Louis Marie Nathalie Isabelle Sophie Camille Claire
    José Antonio Juan Manuel Francisco Luis Carlos Javier María Carmen Ana Laura Isabel Lucía Elena
""".split()
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
)
STREET_TYPES = (
    "Street St Avenue Ave Road Rd Boulevard Blvd Lane Drive Court Square Way".split()
)

_NUMBER_START = r"(?<![\w.+-])"
_NUMBER_END = r"(?![\w-]|\.[0-9])"
_NAME = r"\p{Lu}\p{Ll}++"


class PiiKind(NamedTuple):
    """Detection rules for one kind of PII.

    Candidates are the leftmost, non-overlapping matches of ``pattern``. If the ``definition`` predicate is set,
    matches that satisfy it are treated as PII regardless of the labellers' votes, and the rest are dropped.

    The remaining fields configure the labellers. ``form`` matches the standard format and ``check`` validates the
    value. ``listed`` matches a gazetteer entry in the candidate. ``cues`` are keywords that often precede this kind.
    """

    name: str
    pattern: str
    form: str
    cues: str
    listed: str | None = None
    check: Test | None = None
    definition: Test | None = None


def any_of(words: list[str]) -> str:
    """Build a regex alternation of the given words, without escaping them."""
    return f"(?:{'|'.join(words)})"


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def to_luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = transform(reverse(find_matches(value, "[0-9]")), to_luhn_term)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def _is_card(value: Column) -> Column:
    return length(_digits(value)).between(16, 19) & _passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return length(_digits(value)).between(8, 15)


def _is_ip(value: Column) -> Column:
    return value.rlike(
        r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?(?:\.|\z)){4}\z"
    )


def _passes_mod_97(iban: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        char_value = conv(character, 36, 10).cast("int")
        return (remainder * when(char_value < 10, 10).otherwise(100) + char_value) % 97

    rotated = concat(substr(iban, lit(5)), substring(iban, 1, 4))
    return aggregate(find_matches(rotated, "[A-Z0-9]"), lit(0), update_remainder) == 1


def _is_valid_ssn(value: Column) -> Column:
    """Check that a US Social Security number has no all-zero group and no area number of 666 or above 899."""
    return ~value.rlike("^(?:000|666|9)|-00-|0000$")


RULE_BASED_KINDS = (
    PiiKind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        form=r"[^@]{1,64}@.{1,250}\.[A-Za-z]{2,24}",
        cues="mail email contact write kontakt courriel correo",
        listed=r"@(?:gmail|yahoo|outlook|hotmail|icloud|gmx|proton|mail)",
        definition=isnotnull,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        form=r"[1-9][0-9]{1,2}(?:\.(?:0|[1-9][0-9]{0,2})){3}",
        cues="ip address host client server adresse dirección",
        definition=_is_ip,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        form=r"[0-9]{16,19}|[0-9]{4}(?:[ -][0-9]{4}){3}",
        cues="card visa mastercard karte kreditkarte carte tarjeta",
        listed="^(?:4|5[1-5]|6011|65|35)",
        definition=_is_card,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        form=r"\+[1-9][0-9]{0,2}(?:[ .-]?\(?[0-9]{1,4}\)?){2,6}",
        cues="phone tel call mobile fax telefon handy téléphone teléfono móvil",
        definition=_is_phone,
    ),
)

LEARNED_KINDS = (
    PiiKind(
        "account",
        rf"(?=[0-9]){_NUMBER_START}(?:[0-9]{{13,19}}|[0-9]{{4}}(?:[ -][0-9]{{4,6}}){{2,3}}){_NUMBER_END}",
        form=r"[0-9]{15,16}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}",
        cues="card account visa mastercard amex konto karte compte carte cuenta tarjeta",
        listed="^(?:4|5[1-5]|3[04678]|6011|65)",
        check=_passes_luhn,
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        form=r"[A-Z0-9 ]{15,42}",
        cues="iban account bank konto compte cuenta",
        listed="^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
        check=_passes_mod_97,
    ),
    PiiKind(
        "national_id",
        rf"(?=[0-9]){_NUMBER_START}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_NUMBER_END}",
        form=r"[0-8][0-9-]+",
        cues="ssn security taxpayer tin",
        check=_is_valid_ssn,
    ),
    PiiKind(
        "local_phone",
        rf"(?=[(0-9]){_NUMBER_START}(?<![0-9)] )"
        rf"(?:(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[ .-])[0-9]{{3}}[ .-][0-9]{{4}}|0[0-9]{{1,4}}(?:[ /-][0-9]{{2,8}}){{1,4}})"
        rf"{_NUMBER_END}",
        form=r"(?:[^0-9]{0,2}[0-9]){10,12}",
        cues="phone tel call mobile fax telefon handy téléphone teléfono móvil",
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9]|A[KS]IA)(?=[0-9_-]*+[A-Za-z])[\w-]++",
        form=r"[A-Z0-9]{20}|[a-z]{2,6}(?:[_-](?:live|test|pat))?[_-][A-Za-z0-9_]{20,}|[A-Za-z0-9]{32,64}",
        cues="token key apikey secret password passwd bearer passwort clave",
        listed="^(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abp]-|[sr]k[_-])",
    ),
    PiiKind(
        "person",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?={_NAME} \p{{Lu}}){any_of(GIVEN_NAMES)} {_NAME}"
        rf"|(?=[DFHMPS]){any_of(TITLES)}\.? {_NAME}(?: {_NAME})?)",
        form=rf"\S+(?: {_NAME})? \p{{Lu}}\p{{Ll}}{{2,}}",
        cues="name dear by signed contact author patient von nom par nombre por",
        listed=rf"^(?:\S+ )?{any_of(GIVEN_NAMES)} |^{any_of(TITLES)}\b",
    ),
    PiiKind(
        "address",
        rf"(?=[0-9]){_NUMBER_START}[0-9]{{1,5}}(?: {_NAME}){{1,3}}? {any_of(STREET_TYPES)}\b",
        form=rf"[1-9][0-9]*(?: {_NAME}){{2,3}}",
        cues="address lives live living resides at to",
        listed=" (?:Street|Avenue|Road|Boulevard|Lane|Drive)$",
    ),
)

KINDS = (*RULE_BASED_KINDS, *LEARNED_KINDS)
