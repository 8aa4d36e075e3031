"""Statistical tests of whether a string could have been drawn uniformly at random from its alphabet."""

import math
import string
from collections import Counter
from itertools import pairwise

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase

# Alphabets used to encode secret keys, smallest first.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "hex_upper": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_lowercase,
    "base32_upper": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "base36_upper": string.digits + string.ascii_uppercase,
    "base62": _BASE62,
    "base64": _BASE62 + "+/",
    "base64url": _BASE62 + "-_",
}


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that contains all of the token's characters, or None."""
    characters = set(token)
    return next(
        (name for name, alphabet in ENCODINGS.items() if characters.issubset(alphabet)),
        None,
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Combine the p-values of all tests with Fisher's method. The result is near 0 unless the token looks random."""
    alphabet = ENCODINGS[encoding]
    values = [alphabet.index(character) for character in token]
    p_values = (
        uniformity_p_value(token, alphabet),
        uniformity_p_value(_character_classes(token), _character_classes(alphabet)),
        runs_p_value(values, len(alphabet)),
        serial_correlation_p_value(values),
    )
    statistic = -2 * sum(math.log(max(p_value, 1e-300)) for p_value in p_values)
    return chi_squared_tail(statistic, 2 * len(p_values))


def uniformity_p_value(sample: str, population: str) -> float:
    """Return the p-value of Pearson's chi-squared test that the sample follows the population's symbol distribution."""
    observed_counts = Counter(sample)
    population_counts = Counter(population)
    scale = len(sample) / len(population)
    statistic = sum(
        count**2 / (population_counts[symbol] * scale)
        for symbol, count in observed_counts.items()
    ) - len(sample)
    return chi_squared_tail(statistic, len(population_counts) - 1)


def runs_p_value(values: list[int], alphabet_size: int) -> float:
    """Return the p-value of a runs test that splits the alphabet into lower and upper halves."""
    n_pairs = len(values) - 1
    n_transitions = sum(
        left != right
        for left, right in pairwise(2 * value < alphabet_size for value in values)
    )
    return _two_sided_p_value((2 * n_transitions - n_pairs) / math.sqrt(n_pairs))


def serial_correlation_p_value(values: list[int]) -> float:
    """Return the p-value of the circular lag-1 autocorrelation."""
    n, total = len(values), sum(values)
    scaled_variance = n * sum(value * value for value in values) - total**2
    if not scaled_variance:
        return 0.0
    correlation = (
        n * sum(left * right for left, right in pairwise(values + values[:1]))
        - total**2
    ) / scaled_variance
    return _two_sided_p_value(
        (correlation * (n - 1) + 1) / math.sqrt(n * (n - 3) / (n + 1))
    )


def chi_squared_tail(statistic: float, degrees_of_freedom: int) -> float:
    """Return the upper-tail probability (survival function) of the chi-squared distribution."""
    half = max(statistic, 0.0) / 2
    if degrees_of_freedom % 2:
        tail = math.erfc(math.sqrt(half))
        term = 2 * math.sqrt(half / math.pi) * math.exp(-half)
        divisor = 1.5
    else:
        tail, term, divisor = 0.0, math.exp(-half), 1.0
    for _ in range(degrees_of_freedom // 2):
        tail = tail + term
        term = term * half / divisor
        divisor = divisor + 1
    return min(tail, 1.0)


def _two_sided_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _character_classes(characters: str) -> str:
    """Map each character to its class: upper case, lower case, digit or other.

    For short tokens, class frequencies are much more informative than individual symbol frequencies.
    """
    return "".join(
        "A" if c.isupper() else "a" if c.islower() else "0" if c.isdigit() else "+"
        for c in characters
    )
