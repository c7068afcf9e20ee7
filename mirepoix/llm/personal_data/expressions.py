"""SQL expression builders for processing all regex matches of a text within a single row."""

from __future__ import annotations

from collections.abc import Iterable

# Number of context characters captured on each side of a match.
CONTEXT_CHARS = 32


def quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(result: str, **bindings: str) -> str:
    """Wrap ``result`` in let-style SQL bindings. Each is evaluated once and may reference earlier bindings."""
    for name, value in reversed(bindings.items()):
        result = f"transform(array({value}), {name} -> {result})[0]"
    return result


def case_by_kind(kind: str, cases: Iterable[tuple[str, str]], otherwise: str) -> str:
    branches = " ".join(f"WHEN {quoted(name)} THEN {value}" for name, value in cases)
    return f"CASE {kind} {branches} ELSE {otherwise} END" if branches else otherwise


def prefix_scan(values: str, combine: str) -> str:
    """Return SQL for the n + 1 prefix aggregates of n integers, starting at 0 and using the ``combine`` template.

    Appending to an array copies it, so the input is scanned in sqrt(n) blocks and the block totals are then scanned.
    """

    def scan(array: str) -> str:
        step = combine.format("element_at(done, -1)", "item")
        return (
            f"aggregate({array}, array(0), (done, item) -> array_append(done, {step}))"
        )

    prefix_value = combine.format(
        "bases[place div width]", "folded[place div width][place % width]"
    )
    return let(
        f"transform(sequence(0, size(items)), place -> {prefix_value})",
        items=values,
        width="int(sqrt(size(items))) + 1",
        folded=f"transform(sequence(0, size(items), width), skip -> {scan('slice(items, skip + 1, width)')})",
        bases=scan("transform(folded, part -> element_at(part, -1))"),
    )


def matches(text: str, patterns: Iterable[tuple[str, str]]) -> str:
    """Return SQL for the leftmost non-overlapping matches of each ``(kind, pattern)`` pair, in pattern order.

    Each match has a ``kind``, ``start`` and ``stop`` offsets in code points, a ``value``, and ``before`` and ``after``
    context. Offsets are derived from the lengths of the matches and the gaps between them, so the number of passes
    over the text does not depend on the number of matches.
    """
    searches = ", ".join(
        f"named_struct('kind', {quoted(kind)}, 'pattern', {quoted(pattern)}, "
        f"'found', regexp_extract_all({text}, {quoted(pattern)}, 0))"
        for kind, pattern in patterns
    )
    match_struct = f"""named_struct(
        'kind', search.kind, 'start', stops[i + 1] - length(value), 'stop', stops[i + 1], 'value', value,
        'before', right(concat_ws('', get(gaps, i - 1), get(search.found, i - 1), gaps[i]), {CONTEXT_CHARS}),
        'after', left(concat_ws('', gaps[i + 1], get(search.found, i + 1), get(gaps, i + 2)), {CONTEXT_CHARS}))"""
    pattern_matches = let(
        f"transform(search.found, (value, i) -> {match_struct})",
        gaps=f"split({text}, search.pattern, -1)",
        stops=prefix_scan(
            "transform(search.found, (value, i) -> length(gaps[i]) + length(value))",
            "{} + {}",
        ),
    )
    return f"flatten(transform(filter(array({searches}), search -> size(search.found) > 0), search -> {pattern_matches}))"


def extract_digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]+', '')"


def luhn_remainder(value: str) -> str:
    """Return SQL for the Luhn sum modulo 10. The lookup string maps each digit to the digit sum of its double."""
    digit = "int(substr(digits, -place, 1))"
    term = f"if(place % 2 = 0, int(substr('0246813579', {digit} + 1, 1)), {digit})"
    total = f"aggregate(sequence(1, length(digits)), 0, (total, place) -> (total + {term}) % 10)"
    return let(total, digits=f"'0' || {extract_digits(value)}")


def iban_remainder(value: str) -> str:
    """Return SQL for an IBAN modulo 97, with the first four characters moved last and letters mapped to 10-35."""
    symbols = (
        "regexp_extract_all(substr(compact, 5) || left(compact, 4), '[0-9A-Z]', 0)"
    )
    step = "(total * if(symbol < 'A', 10, 100) + int(conv(symbol, 36, 10))) % 97"
    return let(
        f"aggregate({symbols}, 0, (total, symbol) -> {step})",
        compact=f"replace({value}, ' ', '')",
    )
