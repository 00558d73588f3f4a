"""Statistical randomness tests for strings, built as Spark SQL expressions.

The null hypothesis is that characters are drawn independently and uniformly from the alphabet of
the string's encoding, as in a generated key. Words, paths and identifiers fail these tests.
"""

from string import ascii_lowercase, ascii_uppercase, digits

from daychain.llm.expressions import let

_ALPHANUMERIC = ascii_uppercase + ascii_lowercase + digits

# Maps each encoding to its alphabet and detection regex, ordered by alphabet size.
# Base32 and base36 require a digit; non-hex strings containing only letters are tested as base62.
ENCODINGS = {
    "hex": (digits + "abcdef", "[0-9a-f]+"),
    "hex_upper": (digits + "ABCDEF", "[0-9A-F]+"),
    "base32": (ascii_uppercase + "234567", "(?=.*[2-7])[A-Z2-7]+"),
    "base36": (digits + ascii_lowercase, "(?=.*[0-9])[0-9a-z]+"),
    "base36_upper": (digits + ascii_uppercase, "(?=.*[0-9])[0-9A-Z]+"),
    "base62": (_ALPHANUMERIC, "[A-Za-z0-9]+"),
    "base64": (_ALPHANUMERIC + "+/", "[A-Za-z0-9+/]+"),
    "base64_url": (_ALPHANUMERIC + "-_", "[A-Za-z0-9_-]+"),
    "base64_mixed": (_ALPHANUMERIC + "+/-_", "[A-Za-z0-9+/_-]+"),
}

_CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[+/_-]")


def inferred_encoding(token: str) -> str:
    """Build an expression naming the encoding with the smallest alphabet that matches ``token``."""
    cases = (
        f"WHEN {token} RLIKE '^{pattern}$' THEN '{name}'"
        for name, (_, pattern) in ENCODINGS.items()
    )
    return f"CASE {' '.join(cases)} END"


def randomness_p_value(token: str, encoding: str) -> str:
    """Build an expression for the Bonferroni-corrected minimum p-value across all tests."""
    corrected_p_value = "least(1D, size(tests) * array_min(map_values(tests)))"
    return let("tests", randomness_tests(token, encoding), corrected_p_value)


def randomness_tests(token: str, encoding: str) -> str:
    """Build a map expression from test name to p-value. Tokens need at least two characters."""
    alphabets = ", ".join(
        f"'{name}', '{alphabet}'" for name, (alphabet, _) in ENCODINGS.items()
    )
    class_stats = ", ".join(
        f"""named_struct('seen', regexp_count(sample.chars, '{char_class}'),
                         'share', regexp_count(sample.alphabet, '{char_class}') / sample.k)"""
        for char_class in _CHARACTER_CLASSES
    )
    tests = f"""map('symbols', {_symbol_uniformity()}, 'classes', {_class_uniformity()},
                    'runs', {_runs_test()}, 'serial', {_serial_correlation()})"""
    sample = let(
        "alphabet",
        f"map({alphabets})[{encoding}]",
        f"""named_struct('chars', {token}, 'n', double(length({token})),
                         'alphabet', alphabet, 'k', double(length(alphabet)))""",
    )
    alphabet_classes = f"filter(array({class_stats}), c -> c.share > 0)"
    return let("sample", sample, let("classes", alphabet_classes, tests))


def _symbol_uniformity() -> str:
    """Build a chi-squared test on symbol frequencies to detect overrepresented symbols."""
    symbol_count = "(sample.n - length(replace(sample.chars, symbol)))"
    sum_of_squares = _array_sum(
        "split(sample.alphabet, '')", "symbol", f"pow({symbol_count}, 2)"
    )
    return _chi_squared_tail(
        f"{sum_of_squares} * sample.k / sample.n - sample.n", "(sample.k - 1)"
    )


def _class_uniformity() -> str:
    """Build a chi-squared test on character class frequencies; effective on short strings."""
    chi_squared_term = "pow(c.seen - sample.n * c.share, 2) / (sample.n * c.share)"
    return _chi_squared_tail(
        _array_sum("classes", "c", chi_squared_term), "(size(classes) - 1)"
    )


def _runs_test() -> str:
    """Build a runs test on character classes. Words and numbers have fewer, longer runs."""
    num_runs = f"regexp_count(sample.chars, '{'+|'.join(_CHARACTER_CLASSES)}+')"
    triple_prob = _array_sum("classes", "c", "pow(c.share, 3)")
    mean = "1 + (sample.n - 1) * (1 - pair)"
    variance = f"(sample.n - 1) * pair * (1 - pair) + 2 * (sample.n - 2) * ({triple_prob} - pair * pair)"
    pair_prob = _array_sum("classes", "c", "pow(c.share, 2)")
    return _two_sided_p_value(
        let("pair", pair_prob, f"({num_runs} - ({mean})) / sqrt({variance})")
    )


def _serial_correlation() -> str:
    """Build a lag-1 autocorrelation test to detect sequential or repeated symbols."""
    z_scores = """transform(split(sample.chars, ''), symbol ->
        (instr(sample.alphabet, symbol) - (sample.k + 1) / 2)
        / sqrt((pow(sample.k, 2) - 1) / 12))"""
    lag_product_sum = _array_sum(
        "sequence(1, size(scores) - 1)", "at", "scores[at - 1] * scores[at]"
    )
    return _two_sided_p_value(
        let("scores", z_scores, f"{lag_product_sum} / sqrt(sample.n - 1)")
    )


def _array_sum(array_expr: str, element_name: str, term: str) -> str:
    return f"aggregate({array_expr}, 0D, (total, {element_name}) -> total + {term})"


def _chi_squared_tail(statistic: str, dof: str) -> str:
    """Approximate the chi-squared upper tail using the Wilson-Hilferty cube root transform."""
    variance = f"(2 / (9 * {dof}))"
    return _upper_tail(
        f"(cbrt(({statistic}) / {dof}) - 1 + {variance}) / sqrt({variance})"
    )


def _two_sided_p_value(z_score: str) -> str:
    return f"2 * {_upper_tail(f'abs({z_score})')}"


def _upper_tail(z_score: str) -> str:
    """Approximate the normal upper tail to within 0.3% for any z (Börjesson and Sundberg, 1979)."""
    tail_prob = "exp(-z * z / 2) / sqrt(2 * pi()) / (0.661D * abs(z) + 0.339D * sqrt(z * z + 5.51D))"
    return let("z", z_score, f"IF(z >= 0, {tail_prob}, 1 - {tail_prob})")
