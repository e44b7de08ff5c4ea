"""Spark SQL predicates that validate the checksums of account and identity numbers.

Each takes an expression whose value has only uppercase letters and digits, without separators.
"""

# The check letters of Spanish identity numbers, indexed by remainder.
DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


def luhn(digits: str) -> str:
    """Validate a card number: double every second digit from the right and sum the digits mod 10."""
    term_expr = "IF(place % 2 = 0, int(digit), int(digit) * 2 - IF(digit > '4', 9, 0))"
    return f"{_digit_sum(f'reverse({digits})', term_expr)} % 10 = 0"


def iban(symbols: str) -> str:
    """Validate an IBAN: with the first four characters moved to the end, it equals 1 mod 97."""
    return f"{_mod_97(f'substring({symbols}, 5) || left({symbols}, 4)')} = 1"


def routing_number(digits: str) -> str:
    """Validate a US bank routing number using the repeating digit weights 3, 7 and 1."""
    return f"{_digit_sum(digits, 'int(digit) * array(3, 7, 1)[place % 3]')} % 10 = 0"


def nir(digits: str) -> str:
    """Validate a French social security number: the last two digits are 97 - (the rest mod 97)."""
    return f"{_mod_97(f'left({digits}, 13)')} + int(right({digits}, 2)) = 97"


def dni(symbols: str) -> str:
    """Validate the mod-23 check letter of a Spanish ID. Prefixes X, Y and Z map to 0, 1 and 2."""
    number_expr = f"int(translate(left({symbols}, 8), 'XYZ', '012'))"
    return (
        f"substring('{DNI_LETTERS}', {number_expr} % 23 + 1, 1) = right({symbols}, 1)"
    )


def _digit_sum(digits: str, term_expr: str) -> str:
    terms_expr = f"transform(split({digits}, ''), (digit, place) -> {term_expr})"
    return f"aggregate({terms_expr}, 0, (total, term) -> total + term)"


def _mod_97(symbols: str) -> str:
    """Compute an arbitrary-length number mod 97, mapping the letters A-Z to 10-35."""
    merge_expr = "remainder * IF(symbol > '9', 100, 10) + int(conv(symbol, 36, 10))"
    return f"aggregate(split({symbols}, ''), 0, (remainder, symbol) -> ({merge_expr}) % 97)"
