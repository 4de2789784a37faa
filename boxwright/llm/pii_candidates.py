"""PII candidate generation and feature extraction, implemented entirely as SQL expressions.

Patterns only match from the start of a run of their characters and avoid backtracking, so long runs take linear time
and no stack space. A span is a struct of ``kind``, ``start`` and ``end`` (code point offsets, end exclusive).
"""

from typing import NamedTuple

from boxwright.functions.sql import literal
from boxwright.llm.formulas import let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

_CONTEXT_CHARS = 32


class SpanPattern(NamedTuple):
    """A regex whose leftmost non-overlapping matches are candidates. ``needs`` is a cheap prefilter on the text."""

    kind: str
    pattern: str
    needs: str = "has_digit"
    check: str = "true"


def _digits_only(text: str) -> str:
    return f"regexp_replace({text}, '[^0-9]', '')"


def _passes_luhn(text: str) -> str:
    term = "IF(place % 2 = 0, int(digit), int(digit) * 2 % 10 + int(digit >= '5'))"
    terms = f"transform(regexp_extract_all(reverse({text}), '[0-9]', 0), (digit, place) -> {term})"
    return f"length({_digits_only(text)}) BETWEEN 13 AND 19 AND aggregate({terms}, 0, (sum, term) -> sum + term) % 10 = 0"


def _has_valid_octets(text: str) -> str:
    return f"forall(split({text}, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))"


_HAS_AT = "contains(text, '@')"

# Matches that pass validation are treated as PII without model scoring.
STRICT_PATTERNS = (
    SpanPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _HAS_AT,
    ),
    SpanPattern(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        check=_has_valid_octets("span.value"),
    ),
    SpanPattern("card", r"[0-9](?:[\x20-]?+[0-9])++", check=_passes_luhn("span.value")),
    SpanPattern(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        check=f"length({_digits_only('span.value')}) BETWEEN 9 AND 15",
    ),
)

_AT = r"(?:\x20?@\x20?|\x20?[\[(]at[\])]\x20?|\x20at\x20)"
_DOT = r"(?:\.|\x20?[\[(]dot[\])]\x20?|\x20dot\x20)"
# Every variant of ``_AT`` contains one of these substrings, so the prefilter has no false negatives.
_HAS_AT_VARIANT = f"{_HAS_AT} OR contains(text, 'at]') OR contains(text, 'at)') OR contains(text, ' at ')"

# High-recall patterns. Their matches overlap and are mostly false positives, so the model filters them.
LOOSE_PATTERNS = (
    SpanPattern(
        "email",
        rf"(?<![\p{{L}}\w.%+-])[\p{{L}}\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++){{1,6}}+",
        _HAS_AT_VARIANT,
    ),
    SpanPattern(
        "ip",
        r"(?<![\w:.])[0-9A-Fa-f]{1,4}+(?:(?:::?+|\[\.\])[0-9A-Fa-f]{1,4}+){2,7}+(?![\w:])",
    ),
    SpanPattern(
        "card",
        r"(?<!\w)[0-9]{4}(?:[0-9]{8,15}+|([\x20.-])[0-9]{4,6}+\1[0-9]{4,5}+(?:\1[0-9]{1,4}+)?)(?!\w)",
    ),
    SpanPattern(
        "phone",
        r"(?<![\w.-])(?:\+[0-9]{1,3}+[\x20.-]?)?\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?!\w)",
    ),
    SpanPattern("phone", r"(?<![\w.-])[+(]?[0-9][0-9\x20()./-]{5,17}[0-9](?!\w)"),
    SpanPattern("ssn", r"(?<![\w.-])[0-9]{3}([\x20-]?)[0-9]{2}\1[0-9]{4}(?![\w-])"),
    SpanPattern(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[0-9]{1,3})?(?!\w)",
    ),
    SpanPattern("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{16,}+={0,2}"),
)

# Context keywords that indicate each PII kind, followed by keywords that indicate non-personal numbers and codes.
_CONTEXT_KEYWORDS = {
    "email": "mail|contact|write|reach|send",
    "ip": r"\bip\b|address|host|server|client",
    "card": "card|visa|amex|credit|debit|pay",
    "phone": r"phone|\btel|call|mobil|fax|cell|contact",
    "ssn": "ssn|social|security|taxpayer",
    "iban": "iban|account|bank|transfer",
    "secret": "token|key|secret|passw|bearer|auth",
}
_NON_PII_KEYWORDS = r"order|invoice|tracking|serial|isbn|version|commit|checksum|sha|md5|ticket|total|price|date|time|ref\b|sku|\bid\b"
# Words that precede "at" in ordinary prose, and file extensions that resemble country-code TLDs.
_PROSE_BEFORE_AT = (
    r"\w{3,}(able|ed|ing|ly)|looks?|see|seen|found|sold|is|are|was|were|be|it|us|me|him|her|them|you|more|online|now|"
    r"here|there|out|up|work|works|shop|buy|visit|site|website|page|docs|details|info|free|today|only|and|or"
)
_FILE_EXTENSIONS = (
    "py|js|ts|md|sh|rb|rs|go|cs|gz|db|html?|php|txt|pdf|json|xml|ya?ml|csv|png|jpe?g"
)


def _match_count_expr(pattern: str) -> str:
    return f"least(64, regexp_count(span.value, {literal(pattern)}))"


def _has_match_expr(field: str, pattern: str) -> str:
    return f"int(span.{field} RLIKE {literal(pattern)})"


_KIND_KEYWORD_CASES = " ".join(
    f"WHEN '{kind}' THEN {_has_match_expr('before', f'(?i){keywords}')}"
    for kind, keywords in _CONTEXT_KEYWORDS.items()
)

# Small integer features of a candidate ``span``: format features first, then context features.
FEATURES = {
    **{f"is_{kind}": f"int(span.kind = '{kind}')" for kind in KINDS},
    "length": "least(64, length(span.value))",
    "digits": _match_count_expr("[0-9]"),
    "digit_groups": _match_count_expr("[0-9]+"),
    "first_group": "least(64, length(regexp_extract(span.value, '[0-9]+', 0)))",
    "last_group": "least(64, length(regexp_extract(reverse(span.value), '[0-9]+', 0)))",
    "small_letters": _match_count_expr("[a-z]"),
    "capitals": _match_count_expr("[A-Z]"),
    "switches": _match_count_expr("[0-9][A-Za-z]|[a-z][A-Z0-9]"),
    "spaces": _match_count_expr(" "),
    "dashes": _match_count_expr("-"),
    "dots": _match_count_expr("[.]"),
    "colons": _match_count_expr(":"),
    "slashes": _match_count_expr("/"),
    "brackets": _match_count_expr(r"[(\[]"),
    "at_signs": _match_count_expr("@"),
    "plain_at": _has_match_expr("value", " at "),
    "prose_before_at": _has_match_expr("value", f"(?i)^({_PROSE_BEFORE_AT}) at "),
    "bare_word_first": _has_match_expr("value", r"^\p{L}+ "),
    "spelled_dot": _has_match_expr("value", r"[ \[(]dot[ \])]"),
    "file_ending": _has_match_expr("value", rf"\.({_FILE_EXTENSIONS})$"),
    "dialling_prefix": _has_match_expr("value", r"^\(?[+0]"),
    "date": _has_match_expr(
        "value", r"^((19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](19|20)\d\d)\b"
    ),
    "domain": _has_match_expr("value", r"(?i)\b(com|org|net|edu|gov|info|[a-z]{2})$"),
    "luhn": f"int({_passes_luhn('span.value')})",
    "cue": f"CASE span.kind {_KIND_KEYWORD_CASES} END",
    "harmless_cue": _has_match_expr(
        "before", rf"(?i)\b({_NON_PII_KEYWORDS})\w{{0,3}}\W*(\w+\W*)?$"
    ),
    "assigned": _has_match_expr("before", r"""[=:]\s*["']?$"""),
    "amount": f"{_has_match_expr('before', r'[$€£]\s?$')} | {_has_match_expr('after', r'^\s?(€|(EUR|USD|km|kg|bytes|people)\b)')}",
    "continues": f"{_has_match_expr('before', r'[0-9][ ().:/-]{0,2}$')} | {_has_match_expr('after', r'^[ ().:/-]{0,2}[0-9]')}",
}
FEATURE_VECTOR = f"array({', '.join(FEATURES.values())})"


def candidate_spans_expr(generators: tuple[SpanPattern, ...]) -> str:
    """Build SQL for the candidate spans in ``text``, each with its ``value`` and ``before``/``after`` context."""
    return let(
        "has_digit",
        "text RLIKE '[0-9]'",
        f"concat({', '.join(map(_match_spans_expr, generators))})",
    )


def _match_spans_expr(generator: SpanPattern) -> str:
    """Build SQL for one pattern's spans. Spark reports no match offsets, so derive them from match and gap lengths."""
    pattern = literal(generator.pattern)
    span = (
        f"named_struct('kind', '{generator.kind}', 'start', stop - length(hits[n]), 'end', stop, 'value', hits[n], "
        f"'before', right(gaps[n], {_CONTEXT_CHARS}), 'after', left(gaps[n + 1], {_CONTEXT_CHARS}))"
    )
    end_offsets = prefix_scan(
        "transform(hits, (hit, n) -> length(gaps[n]) + length(hit))", "{} + {}"
    )
    valid_spans = f"filter(transform({end_offsets}, (stop, n) -> {span}), span -> {generator.check})"
    spans_expr = f"IF(size(hits) = 0, array(), {let('gaps', f'split(text, {pattern})', valid_spans)})"
    return f"IF({generator.needs}, {let('hits', f'regexp_extract_all(text, {pattern}, 0)', spans_expr)}, array())"
