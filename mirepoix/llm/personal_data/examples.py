"""Synthetic training data for an unlabelled corpus: generated values inserted between phrases sampled from it."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, regexp_extract, xxhash64

from mirepoix.llm.frames import text_or_empty
from mirepoix.llm.personal_data.candidates import CONTEXT_KEYWORDS, NON_PII_KEYWORDS
from mirepoix.llm.personal_data.expressions import (
    case_by_kind,
    iban_remainder,
    let,
    luhn_remainder,
    quoted,
)

Formats = Mapping[str, Iterable[str]]

# Character set for each wildcard in a format. Drawing a space emits nothing. "|" is a check digit placeholder.
_WILDCARDS = {
    "#": digits,
    "?": digits + " " * 10,
    "!": digits[2:],
    "~": ascii_lowercase,
    "<": ascii_lowercase + " " * 26,
    "^": ascii_uppercase,
    "$": ascii_uppercase + digits[2:8],
    "&": digits + "abcdef",
    "*": digits + ascii_letters,
}

_JWT_FORMAT = "eyJ" + "*" * 17 + ".eyJ" + "*" * 30 + "." + "*" * 43

# Formats that are PII regardless of the preceding keyword.
_DISTINCTIVE_FORMATS = {
    "email": (
        "~~<<<.~~<<??@~~~<<<.com",
        "~~é~<<@~~~~<.fr",
        "~~~<<< [at] ~~~<< [dot] org",
        "~~~<<?(at)~~~~<<.net",
    ),
    "ip": (
        "1??.!?.1??.!?",
        "!?.1??.!?[.]1??",
        "2001:db8:&&&&:&&&:&&&&:&&:&&&&:&&&&",
        "fe80::&&&&:&&&:&&&&",
    ),
    "card": (
        "4##############|",
        "5##############|",
        "4### #### #### ###|",
        "5###-####-####-###|",
        "37## ###### ####|",
    ),
    "phone": (
        "(!##) !##-####",
        "!##-!##-####",
        "!##.!##.####",
        "+1 (!##) !##-####",
        "+!# ### ### ###?",
    ),
    "ssn": ("!##-##-####",),
    "iban": (
        "DE|| #### #### #### #### ##",
        "GB||^^^^##############",
        "FR||#######################",
    ),
    "secret": (
        "AKIA" + "$" * 16,
        "ghp_" + "*" * 36,
        "sk-" + "*" * 40,
        "sk-" + "~" * 32,
        _JWT_FORMAT,
    ),
}
# Formats that are PII only when preceded by a context keyword for their kind.
_AMBIGUOUS_FORMATS = {
    "phone": (
        "!#########",
        "0! ## ## ## ##",
        "0!## ######?",
        "!## !## ####",
        "0!#/#######",
        "!##-####",
    ),
    "ssn": ("!########", "!## ## ####"),
    "birthdate": (
        "19##-0!-1#",
        "1#/0!/19##",
        "!.!.200#",
        "March 1#, 19##",
        "2# January 19##",
    ),
    "secret": (
        "&" * 18,
        "&" * 32,
        "&" * 40,
        "*" * 24,
        "*" * 13 + "/" + "*" * 26,
        "~~~~~<<<#??",
        "^~~~~<<##",
        "*" * 10,
    ),
}
# Formats that are never PII: versions, amounts, tables, ranges, times, codes, URLs and long words.
_HARD_NEGATIVE_FORMATS = (
    "#.#?.#",
    "!##.!##.!##.!##",
    "#?.#?.#?.#?.#?.#",
    "!???.## !???.## !??.##",
    "!????? !????? !?????",
    "!? !? !? !? !? !? !?",
    "19## 19## 20## 20##",
    "19##-20##",
    "!?? ### ###",
    "#.#######???",
    "1############???",
    "978-#-###-#####-#",
    "1#:3#:4#",
    "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&",
    "^^## ^^^^ ^^^^",
    "https://~~~~<<.org/~~~~<<<</~~~<<<?",
    "~~~~<<@#.#?.#",
    "~~~<<@~~~~<<",
    "!? @ !?.##",
    "~~~~<<_~~~~~<<_~~~~~<<?",
    "~" * 16 + "<" * 12,
    "^" * 18 + "<<",
    "^" * 20,
    "~~~~<<: ~~~~~~<<<",
)
_SEPARATORS = (" ", ": ", " is ", "=", ' = "')
_ASSIGNMENT_OPERATORS = (": ", "=", " = ", ' = "', "='", " is ", " ")
_CREDENTIAL_URL_PREFIXES = ("postgres://~~~~<<:", "https://~~~<<<<?:")

# Formats and separators excluded from training, so that thresholds are selected on patterns the model has not seen.
_UNSEEN_DISTINCTIVE_FORMATS = {
    "email": ("~~~<<<_~~<< (at) ~~~~< (dot) de",),
    "ip": ("2a0#:&&&:&&&&::&&",),
    "card": ("6011.####.####.###|",),
    "phone": ("+!# ## #### ####", "(!##)!##.####"),
    "iban": ("ES|| #### #### #### #### ####", "NL||^^^^##########"),
    "secret": ("xoxb-###########-" + "*" * 24, "AIza" + "*" * 35),
}
_UNSEEN_AMBIGUOUS_FORMATS = {
    "phone": ("0!### ######", "0!#-###-###"),
    "birthdate": ("!/!/19##", "Oct. !th 19##", "1#. August 19##"),
    "secret": ("$" * 26, "&" * 64, "~~~<#^~~<#"),
}
_UNSEEN_HARD_NEGATIVE_FORMATS = (
    "##.##.##.###.#",
    "^^^-######-^^",
    "~~~~<-~~~~~<<-~~~~<-~~~",
    "!? ~~~~<< !###",
)
_UNSEEN_SEPARATORS = (" - ", ":  ", '": "')


def _random_choice(choices: Iterable[str], salt: str) -> str:
    """Return SQL that picks one of the ``choices`` expressions by hashing the row ``id`` with ``salt``."""
    choices = list(choices)
    return f"array({', '.join(choices)})[pmod(xxhash64(id, {quoted(salt)}), {len(choices)})]"


def _fill(template: str, salt: str) -> str:
    charset = case_by_kind(
        "symbol",
        ((symbol, quoted(chars)) for symbol, chars in _WILDCARDS.items()),
        "null",
    )
    random_char = f"trim(substr(choices, int(pmod(xxhash64(id, place, {quoted(salt)}), length(choices))) + 1, 1))"
    output_char = let(f"coalesce({random_char}, symbol)", choices=charset)
    return f"array_join(transform(split({template}, ''), (symbol, place) -> {output_char}), '')"


def _with_check_digits(value: str) -> str:
    iban = (
        f"replace(draft, '||', lpad(string(98 - {iban_remainder('zeroed')}), 2, '0'))"
    )
    card = f"replace(draft, '|', string((10 - {luhn_remainder('zeroed')}) % 10))"
    return let(
        f"if(contains(draft, '||'), {iban}, {card})",
        draft=value,
        zeroed="replace(draft, '|', '0')",
    )


def _choose_format(
    distinctive: Formats, ambiguous: Formats, hard_negatives: Iterable[str]
) -> str:
    format_structs = (
        f"named_struct('kind', {quoted(kind)}, 'shape', {quoted(template)}, 'needs_cue', {formats is ambiguous})"
        for formats in (distinctive, ambiguous, {"": hard_negatives})
        for kind, templates in formats.items()
        for template in templates
    )
    return _random_choice(format_structs, "format")


def generate_synthetic_examples(
    docs: DataFrame, count: int = 12_000, max_phrases: int = 500, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ground-truth ``spans``, each with one PII value or hard negative.

    The surrounding context comes from at most ``max_phrases`` documents, sampled by hash. Only alphabetic phrases are
    used, to avoid introducing unlabelled PII. Some rows have a random number next to the value as noise. One row in
    eight is flagged ``held_out`` and uses a format and keyword separator that never appear in the training rows.
    """
    phrase = regexp_extract(
        text_or_empty(), r"(?<!\S)(?:\p{L}{1,20} ){5}\p{L}{1,20}(?!\S)", 0
    ).alias("phrase")
    sampled_rows = (
        docs.select(phrase)
        .orderBy(col("phrase") == "", xxhash64("phrase"))
        .take(max_phrases)
    )
    phrases = [
        quoted(text) for text in sorted({"", *(row.phrase for row in sampled_rows)})
    ]

    def pick_literal(texts: Iterable[str], salt: str) -> str:
        return _random_choice(map(quoted, texts), salt)

    keyword = case_by_kind(
        "kind",
        (
            (kind, pick_literal(words, "cue"))
            for kind, words in CONTEXT_KEYWORDS.items()
        ),
        "null",
    )
    separator = case_by_kind(
        "kind",
        [("secret", pick_literal(_ASSIGNMENT_OPERATORS, "join"))],
        pick_literal(_SEPARATORS, "join"),
    )
    separator = f"if(held_out, {pick_literal(_UNSEEN_SEPARATORS, 'join')}, {separator})"
    prefixes = {
        "own": f"{keyword} || {separator}",
        "harmless": f"{pick_literal(NON_PII_KEYWORDS, 'cue')} || {separator}",
        "login": _fill(pick_literal(_CREDENTIAL_URL_PREFIXES, "scheme"), "user"),
    }
    noise_formats = [""] * 10 + ["!????? ", "!?.## "]
    unseen_format = _choose_format(
        _UNSEEN_DISTINCTIVE_FORMATS,
        _UNSEEN_AMBIGUOUS_FORMATS,
        _UNSEEN_HARD_NEGATIVE_FORMATS,
    )
    train_format = _choose_format(
        _DISTINCTIVE_FORMATS, _AMBIGUOUS_FORMATS, _HARD_NEGATIVE_FORMATS
    )
    contexts = ["own", "own", "none", "none", "harmless"]
    is_password = "kind = 'secret' AND needs_cue AND NOT contains(shape, '/')"
    context = f"if({is_password}, {pick_literal([*contexts, 'own', 'login'], 'setting')}, {pick_literal(contexts, 'setting')})"

    ids_df = docs.sparkSession.range(seed << 32, (seed << 32) + count).withColumn(
        "held_out", col("id") % 8 == 0
    )
    formats_df = ids_df.selectExpr(
        "*", f"inline(array(if(held_out, {unseen_format}, {train_format})))"
    ).withColumn("cue", expr(context))
    parts_df = formats_df.selectExpr(
        "kind",
        "held_out",
        "kind != '' AND (cue IN ('own', 'login') OR NOT needs_cue) AS is_personal",
        f"""concat_ws('', {_random_choice(phrases, 'left')}, ' ', {_fill(pick_literal(noise_formats, 'stray left'), 'left')},
            {case_by_kind('cue', prefixes.items(), 'null')}) AS opening""",
        f"{_with_check_digits(_fill('shape', 'value'))} AS value",
        f"""concat(if(cue = 'login', '@localhost/app', ''), {pick_literal([' ', ' ', ', ', '" '], 'gap')},
            {_fill(pick_literal(noise_formats, 'stray right'), 'right')}, {_random_choice(phrases, 'right')}) AS closing""",
    )
    span = "named_struct('kind', kind, 'start', length(opening), 'end', length(opening) + length(value))"
    spans = f"if(is_personal, array({span}), array()) AS spans"
    return parts_df.selectExpr("opening || value || closing AS text", spans, "held_out")
