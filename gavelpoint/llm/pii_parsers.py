"""PII anchor patterns and the parsers they trigger.

Each parser takes the ASCII-folded text, the lowest offset it may scan (``floor``), and the anchor's
``start`` and ``end``. It returns the offset it has consumed up to, and the valid spans it found.
"""

from string import ascii_lowercase as LETTERS
from string import digits as DIGITS

Span = tuple[str, int, int]
ParseResult = tuple[int, list[Span]]

# Replaces every non-ASCII character in folded text.
NON_ASCII_PLACEHOLDER = "?"
WORD_CHARS = LETTERS + DIGITS
EMAIL_LOCAL = WORD_CHARS + "._%+-"
HOST_LABEL = WORD_CHARS + "-"
PHONE_CHARS = DIGITS + " ().-"
URL_CHARS = WORD_CHARS + "-._~:/?#@!$&*+,;=%"
SECRET_CHARS = WORD_CHARS + "-._~+/=!@#$%^&*"
SECRET_PARAMETERS = ("token=", "password=", "key=", "secret=", "session=", "email=")
SPELLED_AT = ("[at]", "(at)", "{at}")
SPELLED_DOT = ("[dot]", "(dot)", "{dot}")
STREET_TYPES = (
    "street",
    "avenue",
    "road",
    "boulevard",
    "lane",
    "st.",
    "ave.",
    "rd.",
    "blvd.",
)
STREET_NAME_STOPWORDS = ("a", "the", "this", "that", "by", "in", "of", "on", "to")
# Words and separators allowed between a keyword and its value, as in "account no. 12345678".
CUE_FILLERS, CUE_SIGNS = ("number", "no", "nr", "is"), " \t.:#="
DIGITS_TO_ZERO = bytes.maketrans(DIGITS.encode(), b"0" * 10)


def fold_to_ascii(text: str) -> tuple[str, str]:
    """Return the text as lowercase ASCII, preserving offsets, and a copy with all digits as 0."""
    folded = text.encode("ascii", "replace").lower()
    return folded.decode(), folded.translate(DIGITS_TO_ZERO).decode()


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` ends in a valid Luhn check digit."""
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def _scan_forward(text: str, pos: int, allowed: str) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _scan_backward(text: str, pos: int, allowed: str, floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _scan_groups(
    text: str, pos: int, allowed: str, separators: str, most: int | None = None
) -> list[tuple[int, int]]:
    """Return the bounds of consecutive runs of ``allowed`` characters, one separator apart."""
    groups = []
    while len(groups) != most and (end := _scan_forward(text, pos, allowed)) > pos:
        groups.append((pos, end))
        if end == len(text) or text[end] not in separators:
            break
        pos = end + 1
    return groups


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _is_card(text: str) -> bool:
    return 14 <= len(digits := _extract_digits(text)) <= 19 and passes_luhn(digits)


def _is_whole_word(text: str, start: int, end: int) -> bool:
    return (
        not text[max(start - 1, 0) : start].isalpha()
        and not text[end : end + 1].isalpha()
    )


def _find_value_start(text: str, end: int) -> int:
    """Return the start offset of the value that follows a keyword."""
    pos = _scan_forward(text, end, CUE_SIGNS)
    for filler in CUE_FILLERS:
        stop = pos + len(filler)
        if text[pos:stop] == filler and text[stop : stop + 1] in CUE_SIGNS:
            pos = _scan_forward(text, stop, CUE_SIGNS)
    return pos


def _parse_email(text: str, floor: int, start: int, end: int) -> ParseResult:
    span_start = _scan_backward(text, start, EMAIL_LOCAL, floor)
    labels = _scan_groups(text, end, HOST_LABEL, ".")
    if span_start == start or len(labels) < 2:
        return end, []
    return labels[-1][1], [("email", span_start, labels[-1][1])]


def _parse_ip(text: str, floor: int, start: int, end: int) -> ParseResult:
    groups = _scan_groups(
        text, _scan_backward(text, start, DIGITS, floor), DIGITS, ".", most=4
    )
    span_start, span_end = groups[0][0], groups[-1][1]
    octets = [text[slice(*group)].lstrip("0") for group in groups]
    is_valid = len(groups) == 4 and all(
        (len(octet), octet) <= (3, "255") for octet in octets
    )
    return span_end, [("ip", span_start, span_end)] * is_valid


def _parse_card(text: str, floor: int, start: int, end: int) -> ParseResult:
    """Parse a whole digit run as a card number, falling back to card numbers embedded in it."""
    groups = _scan_groups(text, start, DIGITS, " -")
    run_end = groups[-1][1]
    if _is_card(text[start:run_end]):
        return run_end, [("card", start, run_end)]
    spans, index = [], 0
    while index < len(groups):
        is_4x4_format = [stop - pos for pos, stop in groups[index : index + 4]] == [
            4
        ] * 4
        span_start = groups[index][0]
        span_end = groups[index + 3 * is_4x4_format][1]
        if _is_card(text[span_start:span_end]) and text[span_start] in "3456":
            spans.append(("account", span_start, span_end))
            index += 3 * is_4x4_format
        index += 1
    return run_end, spans


def _parse_international_phone(
    text: str, floor: int, start: int, end: int
) -> ParseResult:
    """Parse an international phone number, using the shortest valid prefix if it is too long."""
    run = text[start : _scan_forward(text, end, PHONE_CHARS)].rstrip(" ().-")
    run_end = start + len(run)
    num_digits = len(_extract_digits(run))
    if num_digits <= 15:
        return run_end, [("phone", start, run_end)] * (num_digits >= 10)
    split_points = (pos for pos, char in enumerate(run[:32]) if char == " ")
    valid_ends = [
        pos for pos in split_points if 10 <= len(_extract_digits(run[:pos])) <= 15
    ]
    return run_end, [("telephone", start, start + pos) for pos in valid_ends[:1]]


def _parse_obfuscated_email(text: str, floor: int, start: int, end: int) -> ParseResult:
    """Parse an email address written as "name [at] host [dot] org"."""
    name_end = _scan_backward(text, start, " ", floor)
    span_start = _scan_backward(text, name_end, EMAIL_LOCAL, floor)
    pos = end
    span_end = end
    num_labels = 0
    while labels := _scan_groups(text, _scan_forward(text, pos, " "), HOST_LABEL, "."):
        span_end = labels[-1][1]
        num_labels = num_labels + len(labels)
        pos = _scan_forward(text, span_end, " ")
        if not text.startswith(SPELLED_DOT, pos):
            break
        pos += len(SPELLED_DOT[0])
    return (
        (span_end, [("mailbox", span_start, span_end)])
        if span_start < name_end and num_labels > 1
        else (end, [])
    )


def _parse_private_url(text: str, floor: int, start: int, end: int) -> ParseResult:
    """Parse a URL with userinfo or a sensitive query parameter. Other URLs are not PII."""
    rest = text[end : _scan_forward(text, end, URL_CHARS)].rstrip(".,;:!?")
    query = rest.partition("?")[2]
    is_private = "@" in rest.partition("/")[0] or any(
        name in query for name in SECRET_PARAMETERS
    )
    span_end = end + len(rest)
    return (
        span_end,
        [("url", _scan_backward(text, start, LETTERS, floor), span_end)] * is_private,
    )


def _parse_national_phone(text: str, floor: int, start: int, end: int) -> ParseResult:
    span_start = _find_value_start(text, end)
    run = text[span_start : _scan_forward(text, span_start, PHONE_CHARS)].rstrip(
        " ().-"
    )
    is_valid = _is_whole_word(text, start, end) and 7 <= len(_extract_digits(run)) <= 15
    return (
        span_start + len(run),
        [("telephone", span_start, span_start + len(run))] * is_valid,
    )


def _parse_iban(text: str, floor: int, start: int, end: int) -> ParseResult:
    """Parse the longest run of groups after the keyword that passes the ISO 13616 checksum."""
    span_start = _find_value_start(text, end)
    lookahead = text[span_start : span_start + 44]
    for _, stop in reversed(_scan_groups(lookahead, 0, WORD_CHARS, " ")):
        iban = lookahead[:stop].replace(" ", "")
        if 15 <= len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit():
            if (
                int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
                == 1
            ):
                return span_start + stop, [("iban", span_start, span_start + stop)]
    return end, []


def _parse_account(text: str, floor: int, start: int, end: int) -> ParseResult:
    span_start = _find_value_start(text, end)
    span_end = max(
        (stop for _, stop in _scan_groups(text, span_start, DIGITS, " -")),
        default=span_start,
    )
    is_valid = (
        _is_whole_word(text, start, end)
        and 8 <= len(_extract_digits(text[span_start:span_end])) <= 17
    )
    return span_end, [("account", span_start, span_end)] * is_valid


def _parse_ssn(text: str, floor: int, start: int, end: int) -> ParseResult:
    area, group, serial = text[start:end].split("-")
    adjacent_chars = text[max(start - 1, 0) : start] + text[end : end + 1]
    is_assignable = (
        area not in ("000", "666") and area < "900" and int(group) and int(serial)
    )
    is_valid = bool(is_assignable) and not any(
        char in HOST_LABEL for char in adjacent_chars
    )
    return end, [("ssn", start, end)] * is_valid


def _parse_street_address(text: str, floor: int, start: int, end: int) -> ParseResult:
    """Parse a house number followed by one to three words and a street type."""
    pos = start
    for _ in range(3 * _is_whole_word(text, start + 1, end)):
        word_start = _scan_backward(text, pos, LETTERS + NON_ASCII_PLACEHOLDER, floor)
        if (
            word_start in (pos, floor)
            or text[word_start - 1] != " "
            or text[word_start:pos] in STREET_NAME_STOPWORDS
        ):
            break
        pos = word_start - 1
        number_start = _scan_backward(text, pos, WORD_CHARS + ".", floor)
        if text[number_start:pos].isdigit() and pos - number_start <= 5:
            return end, [("street", number_start, end)]
    return start, []


def _parse_secret(text: str, floor: int, start: int, end: int) -> ParseResult:
    """Parse an assigned value of at least eight characters containing both letters and digits."""
    span_start = _scan_forward(text, end, " \t\"':=")
    if not {":", "="} & set(text[end:span_start]):
        return end, []
    value = text[span_start : _scan_forward(text, span_start, SECRET_CHARS)].rstrip(".")
    is_valid = (
        len(value) >= 8
        and any(map(str.isalpha, value))
        and any(map(str.isdigit, value))
    )
    return (
        span_start + len(value),
        [("secret", span_start, span_start + len(value))] * is_valid,
    )


# (parser, anchors) pairs. A 0 in an anchor matches any digit.
PARSERS = (
    (_parse_email, ("@",)),
    (_parse_ip, ("0.0",)),
    (_parse_card, ("00", "0 0", "0-0")),
    (_parse_international_phone, ("+0",)),
    (_parse_obfuscated_email, SPELLED_AT),
    (_parse_private_url, ("://",)),
    (_parse_national_phone, ("tel", "phone", "telephone", "mobile", "fax")),
    (_parse_iban, ("iban",)),
    (_parse_account, ("account", "acct", "konto", "compte", "cuenta")),
    (_parse_ssn, ("000-00-0000",)),
    (_parse_street_address, tuple(" " + name for name in STREET_TYPES)),
    (_parse_secret, ("token", "password", "passwd", "secret", "api_key", "apikey")),
)
