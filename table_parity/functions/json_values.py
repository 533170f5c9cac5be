"""Strict JSON parsing and canonicalization."""

# Matches a string literal, a run of numeric characters, or a run of any other characters.
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\[\s\S]?)*+"?|[-0-9][-+.0-9eE]*+|[^-0-9"]++'
_NUMBER_PATTERN = r"^(-?)(0|[1-9][0-9]*)(?:[.]([0-9]+))?(?:[eE]([-+]?[0-9]+))?$"

# Spark parses a number losslessly if it has no exponent and at most this many digits on each side of the decimal point.
_MAX_PLAIN_DIGITS = 18
_PRECISION_LOSS_PATTERN = (
    rf"[0-9][eE][-+]?[0-9]+(?:[\s,\]}}]|$)|[0-9]{{{_MAX_PLAIN_DIGITS + 1}}}"
)


def parse_strict_json(text: str, alias: str) -> list[str]:
    """Return select expressions that parse ``text`` into the variant ``alias``, null unless it is one JSON value.

    Spark's parser rejects duplicate keys but ignores trailing content after the first value. To detect
    trailing content, the text is wrapped in an array and followed by its own hash as a sentinel.
    """
    return [
        f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']')) AS {alias}_marked",
        f"""IF(try_variant_get({alias}_marked, '$[1]', 'bigint') = xxhash64({text}),
               variant_get({alias}_marked, '$[0]'), NULL) AS {alias}""",
    ]


def may_lose_precision(text: str) -> str:
    """Check whether JSON ``text`` may contain a number that Spark would parse as a double."""
    return f"{text} RLIKE r'{_PRECISION_LOSS_PATTERN}'"


def normalize_json_numbers(text: str) -> str:
    """Canonicalize the numbers in JSON ``text`` so that equal numbers compare equal after Spark parses them.

    ``1e2`` becomes ``100``. A number that is too long or too small for plain notation becomes an
    object containing its significant digits and magnitude. Invalid JSON stays invalid.
    """
    sign, int_part, frac_part, exponent = (
        f"regexp_extract(token, r'{_NUMBER_PATTERN}', {group})" for group in range(1, 5)
    )
    all_digits = f"concat({int_part}, {frac_part})"
    sig_digits = f"trim(BOTH '0' FROM {all_digits})"
    magnitude = f"""(length(trim(LEADING '0' FROM {all_digits})) - length({frac_part})
                     + coalesce(try_cast({exponent} AS decimal(30,0)), 0))"""
    scientific = f"concat({sign}, '0.', {sig_digits}, 'e', {magnitude})"
    normalized = f"""CASE WHEN token NOT RLIKE r'{_NUMBER_PATTERN}' THEN token
                         WHEN {sig_digits} = '' THEN '0'
                         WHEN {magnitude} <= {_MAX_PLAIN_DIGITS} AND length({sig_digits}) - {magnitude} <= {_MAX_PLAIN_DIGITS}
                         THEN try_cast(CAST({scientific} AS decimal({2 * _MAX_PLAIN_DIGITS},{_MAX_PLAIN_DIGITS})) AS string)
                         ELSE concat(r'{{"\\u0000number":"', {scientific}, '"}}') END"""
    return f"array_join(transform(regexp_extract_all({text}, r'{_TOKEN_PATTERN}', 0), token -> {normalized}), '')"
