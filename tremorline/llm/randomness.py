"""Statistical tests of whether a token was drawn at random from the alphabet of its encoding."""

import math
from collections import Counter
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

# Alphabets used to encode keys, smallest first, with symbols ordered by digit value.
ALPHABETS = {
    "base16": digits + "abcdef",
    "base32": ascii_lowercase + "234567",
    "base36": digits + ascii_lowercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}


def assess_randomness(token: str) -> tuple[str, float] | None:
    """Return the smallest encoding whose alphabet covers the token, and the p-value for randomness in that encoding.

    The tests are combined using Fisher's method. Returns None for plain words and numbers: capitalized
    words, and tokens that contain fewer than two of lowercase letters, uppercase letters and digits.
    """
    has_lower = token != token.upper()
    has_upper = token != token.lower()
    has_digit = any(map(str.isdigit, token))
    if has_lower + has_upper + has_digit < 2 or (token.istitle() and not has_digit):
        return None
    for encoding, alphabet in ALPHABETS.items():
        symbols = token.lower() if alphabet.islower() and not has_lower else token
        if set(symbols) <= set(alphabet):
            values = list(map(alphabet.index, symbols))
            p_values = [
                *_uniformity_test(symbols, alphabet),
                _runs_test(values, len(alphabet)),
                _serial_correlation_test(values),
            ]
            fisher_statistic = -2 * sum(
                math.log(max(p_value, 1e-300)) for p_value in p_values
            )
            return encoding, _chi_squared_p_value(fisher_statistic, 2 * len(p_values))
    return None


def _uniformity_test(symbols: str, alphabet: str) -> tuple[float, float]:
    """Return p-values for Pearson's chi-squared test, split into independent between-class and within-class parts.

    A short token has too few samples for per-symbol counts, but enough for the few symbol classes.
    """
    length = len(symbols)
    total_chi2 = (
        sum(count**2 for count in Counter(symbols).values()) * len(alphabet) / length
        - length
    )
    class_sizes = Counter(map(_symbol_class, alphabet))
    observed = Counter(map(_symbol_class, symbols))
    between_chi2 = (
        sum(count**2 / class_sizes[name] for name, count in observed.items())
        * len(alphabet)
        / length
        - length
    )
    return (
        _chi_squared_p_value(between_chi2, len(class_sizes) - 1),
        _chi_squared_p_value(
            total_chi2 - between_chi2, len(alphabet) - len(class_sizes)
        ),
    )


def _symbol_class(symbol: str) -> tuple[bool, bool, bool]:
    return symbol.islower(), symbol.isupper(), symbol in "aeiou"


def _runs_test(values: list[int], radix: int) -> float:
    """Return the Wald-Wolfowitz p-value for runs of values in the lower or upper half of the alphabet."""
    is_high = [2 * value >= radix for value in values]
    length, num_high = len(values), sum(is_high)
    expected = 2 * num_high * (length - num_high) / length
    variance = expected * (expected - 1) / (length - 1)
    transitions = sum(left != right for left, right in pairwise(is_high))
    return (
        _two_sided_p_value((transitions - expected) / math.sqrt(variance))
        if variance > 0
        else 2.0 ** (1 - length)
    )


def _serial_correlation_test(values: list[int]) -> float:
    """Return the p-value for the circular lag-1 autocorrelation of the values."""
    length = len(values)
    mean = sum(values) / length
    centered = [value - mean for value in values]
    lagged_product_sum = sum(
        left * right for left, right in pairwise([*centered, centered[0]])
    )
    correlation = lagged_product_sum / sum(value**2 for value in centered)
    return _two_sided_p_value((correlation + 1 / (length - 1)) * math.sqrt(length + 1))


def _two_sided_p_value(z_score: float) -> float:
    return math.erfc(abs(z_score) / math.sqrt(2))


def _chi_squared_p_value(statistic: float, degrees_of_freedom: int) -> float:
    """Approximate the chi-squared p-value using the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (
        math.erfc(
            (math.cbrt(statistic / degrees_of_freedom) - 1 + variance)
            / math.sqrt(2 * variance)
        )
        / 2
    )
