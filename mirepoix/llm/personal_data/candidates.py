"""Candidate span generation and feature extraction for PII detection."""

from __future__ import annotations

from mirepoix.llm.personal_data.expressions import (
    case_by_kind,
    extract_digits,
    iban_remainder,
    luhn_remainder,
    matches,
    quoted,
)

STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "ssn", "iban", "birthdate", "secret")

# Strict patterns. The lookbehinds and possessive quantifiers do not change the matches; they keep matching linear-time
# and avoid deep recursion on long runs of letters or digits.
_STRICT_PATTERNS = (
    (
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    ("ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"),
    ("card", r"[0-9](?:[ -]?[0-9])++"),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]"),
)

# Phrases that precede a credential without a delimiter, and words that only describe one (e.g. "password is wrong").
_SECRET_PHRASE_PREFIX = "(?i:pass(?:word|phrase|code) (?:is|was) |bearer )"
_NON_PASSWORD_WORDS = "(?:[a-z]+ed|(?:in)?(?:correct|valid|secure)|wrong|weak|strong|missing|optional|never|only|tokens?)"

# Permissive patterns tuned for recall. Different patterns may produce duplicate or overlapping spans.
_CANDIDATE_PATTERNS = (
    (
        "email",
        r"(?U)(?<![\w.%+-])[\w.%+-]{1,64}+(?:@| @ | ?[\[(]at[\])] ?)[\w-]{1,63}+"
        r"(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63}+){0,6}",
    ),
    ("ip", r"\d(?<!\d\d)\d{0,2}(?:(?:\.|\[\.\])\d{1,3}){3}(?!\d)"),
    ("ip", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}(?!\w)"),
    (
        "card",
        r"\d(?<!\d\d)(?:\d{12,18}|\d{3}([ .-])\d{4,6}\1\d{4,5}(?:\1\d{4})?)(?!\d)",
    ),
    (
        "phone",
        r"(?=[+(\d])(?<!\w)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\) ?)?\d(?:[ ./-]?\d){5,12}(?!\w)",
    ),
    ("phone", r"(?:\(\d{3}\) ?|\d(?<!\w\d)\d\d[.-])\d{3}[.-]\d{4}(?!\w)"),
    ("ssn", r"\d(?<!\w\d)\d\d([ -]?)\d\d\1\d{4}(?!\w)"),
    ("iban", r"[A-Z](?<!\w\w)[A-Z]\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?(?!\w)"),
    ("birthdate", r"\d(?<!\w\d)(?:\d{3}-\d\d-\d\d|\d?([./])\d\d?\1\d{4})(?!\w)"),
    (
        "birthdate",
        r"\d(?<!\w\d)\d?(?:\.|st|nd|rd|th)? (?:of |de )?\p{L}{3,10}+\.?,? (?:de )?\d{4}(?!\w)",
    ),
    ("birthdate", r"[A-S](?<!\w\w)[a-z]{2,8}+\.? \d\d?(?:st|nd|rd|th)?,? \d{4}(?!\w)"),
    ("secret", r"(?<![\w+/-])[\w+/-]{16,}+(?:\.[\w-]{8,}+){0,4}"),
    ("secret", r"""(?<=[=:"' ])(?<=[=:] ?["']?)[^\s"'=:,;]{6,}+"""),
    ("secret", r"(?<=:)(?<=://[^\s:/@]{0,40}:)[^\s/@]++(?=@)"),
    (
        "secret",
        rf"""(?<=[rs] |["'])(?<={_SECRET_PHRASE_PREFIX}["']?)(?!{_NON_PASSWORD_WORDS}\b)[^\s"',;]{{3,200}}[^\s"',;.]""",
    ),
)

# Context keywords that indicate each kind of PII, and keywords that indicate a non-PII number or code.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "courriel", "correo"),
    "ip": ("ip", "ip address", "host", "client", "login from"),
    "card": (
        "card",
        "card number",
        "visa",
        "mastercard",
        "amex",
        "kreditkarte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "call me at",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "social security number", "taxpayer id"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "birthdate": (
        "born",
        "born on",
        "dob",
        "date of birth",
        "birthday",
        "geboren am",
        "né le",
        "nacido el",
    ),
    "secret": (
        "password",
        "passphrase",
        "passcode",
        "passwd",
        "pwd",
        "passwort",
        "contraseña",
        "token",
        "bearer",
        "secret",
        "api_key",
        "api key",
        "api-key",
        "apikey",
        "access_key",
        "access key",
        "secret_key",
        "private_key",
    ),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "version",
    "build",
    "commit",
    "sha256",
    "checksum",
    "total",
    "part no",
)


def _digit_count(value: str) -> str:
    return f"length({extract_digits(value)})"


def _rlike(value: str, pattern: str) -> str:
    return f"({value} RLIKE {quoted(pattern)})"


def _regexp_count(value: str, pattern: str) -> str:
    return f"regexp_count({value}, {quoted(pattern)})"


def _preceded_by_keyword(keywords: tuple[str, ...]) -> str:
    return _rlike(
        "span.before",
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})(?: is| was)?\W{{0,4}}\z",
    )


# API key formats of well-known services, and the JSON Web Token (JWT) format.
_API_KEY_PATTERNS = (
    r"A[KS]IA[A-Z\d]{16}",
    r"(?:gh[pousr]_|github_pat_|glpat-|sk-|[rs]k_live_|xox[abprs]-|AIza|hf_|npm_)[\w-]{20,}",
    r"eyJ[\w-]+\.[\w-]+\.[\w-]+",
)
_VALIDITY_CHECKS = {
    "ip": r"forall(regexp_extract_all(span.value, '[0-9]+', 0), part -> double(part) <= 255)",
    "card": f"if({_digit_count('span.value')} BETWEEN 13 AND 19, {luhn_remainder('span.value')} = 0, false)",
    "phone": f"{_digit_count('span.value')} BETWEEN 9 AND 15",
}
_WELL_FORMED_CHECKS = {
    **_VALIDITY_CHECKS,
    "email": _rlike("span.value", r"(?:\.|dot[\])] ?)\p{L}{2,}\z"),
    "ip": f"if(contains(span.value, ':'), {_rlike('span.value', '::|(?:.*?:){7}')}, {_VALIDITY_CHECKS['ip']})",
    "phone": _rlike(
        "span.value", r"\A(?:\+\d.{8,}|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4})\z"
    ),
    "ssn": _rlike("span.value", r"\A(?!000)\d{3}-\d\d-\d{4}\z"),
    "iban": f"length(span.value) >= 15 AND {iban_remainder('span.value')} = 1",
    "secret": _rlike("span.value", rf"\A(?:{'|'.join(_API_KEY_PATTERNS)})\z"),
}

FEATURES = {
    **{f"is_{kind}": f"span.kind = {quoted(kind)}" for kind in KINDS},
    "well_formed": case_by_kind("span.kind", _WELL_FORMED_CHECKS.items(), "false"),
    "length": "length(span.value)",
    "digits": _digit_count("span.value"),
    "capitals": _regexp_count("span.value", "[A-Z]"),
    "small_letters": _regexp_count("span.value", "[a-z]"),
    "digit_groups": _regexp_count("span.value", "[0-9]+"),
    "spaces": _regexp_count("span.value", " "),
    "dots": _regexp_count("span.value", r"\."),
    "dashes": _regexp_count("span.value", "-"),
    "first_character": "ascii(span.value)",
    "announced": case_by_kind(
        "span.kind",
        (
            (kind, _preceded_by_keyword(keywords))
            for kind, keywords in CONTEXT_KEYWORDS.items()
        ),
        "false",
    ),
    "announced_harmless": _preceded_by_keyword(NON_PII_KEYWORDS),
    "assigned": _rlike("span.before", r"""[=:] ?["']?\z"""),
    "in_login": _rlike("span.before || left(span.after, 1)", r"(?:\A|//)[^\s:/@]*:@\z"),
    "attached_before": _rlike("span.before", r"(?:[\w+]|\w[./:@-])\z"),
    "attached_after": _rlike("span.after", r"\A[./:@-]?\w"),
    "digits_before": _digit_count("right(span.before, 12)"),
    "digits_after": _digit_count("left(span.after, 12)"),
}


def find_strict_spans(text: str) -> str:
    """Return SQL for the strict-pattern matches that pass validation. Invalid matches are not retried as shorter spans."""
    valid_spans = f"filter({matches(text, _STRICT_PATTERNS)}, span -> {case_by_kind('span.kind', _VALIDITY_CHECKS.items(), 'true')})"
    return f"if({_rlike(text, '[0-9@]')}, {valid_spans}, array())"


def find_candidate_spans(text: str) -> str:
    return matches(text, _CANDIDATE_PATTERNS)


def features() -> str:
    """Return SQL that computes ``FEATURES`` for the match named ``span``, as an array of doubles."""
    return f"array({', '.join(f'double({feature})' for feature in FEATURES.values())})"
