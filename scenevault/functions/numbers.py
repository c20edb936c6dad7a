"""SQL expressions for numeric parsing, cloud cover validation and integer division."""

DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"


def parse_decimal(text: str) -> str:
    """Parse a plain decimal string as a double. Returns null for blanks, exponents, `n/a`, etc."""
    return rf"try_cast(regexp_extract({text}, r'\A{DECIMAL_PATTERN}\z', 0) AS double)"


def known_cloud(percent: str = "cloud_cover") -> str:
    """Replace cloud cover outside [0, 100], such as the fill value -9999, with null."""
    return f"IF({percent} BETWEEN 0 AND 100, {percent}, NULL)"


def floor_div(value: str, divisor: int) -> str:
    """Perform exact integer division, rounding toward negative infinity."""
    return f"(({value} - pmod({value}, {divisor})) div {divisor})"
