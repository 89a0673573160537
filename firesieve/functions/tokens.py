"""Named ``key=value`` fields of many lines at once.

Tokens of ordinary lines are found with numpy over the bytes of a whole Arrow
batch.  Lines whose quotes do not simply enclose values are read one by one with
``TOKEN_PATTERN``, which defines what a token is.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# One token: a key at the start of the line or after a space, then '=', then
# either a double-quoted value (to the next quote or the end of the line) or
# the rest of the space-delimited token.  Group 1 is the key.  Group 2 is the
# value already cleaned: a quoted value without its quotes, a plain value
# without trailing commas (the commas and quotes stay outside the group).
# Every repeat is possessive: no shorter match could succeed, so none is tried.
TOKEN_PATTERN = r'(?:^| )([^ =]++)="?+((?<==")[^"]*+|(?<==)[^ ,]*+(?:,++[^ ,]++)*+)"?+'

_SPACE, _QUOTE, _COMMA, _EQUALS = b' ",='


def read_fields(lines: pa.Array, names: tuple[str, ...]) -> list[pa.Array]:
    """One text column for each of ``names``: the value of its first token, null when absent or empty."""
    try:
        lines = pc.fill_null(lines.cast(pa.string()), "")
    except pa.ArrowInvalid:  # Not UTF-8.
        lines = pa.array([(line or b"").decode(errors="replace") for line in lines.to_pylist()], pa.string())
    even = pc.equal(pc.bit_wise_and(pc.count_substring(lines, '"'), 1), 0)
    columns, odd = _read_even(pc.if_else(even, lines, ""), names)
    odd |= ~even.to_numpy(zero_copy_only=False)
    if odd.any():
        mask = pa.array(odd)
        slow = _read_each(lines.filter(mask).to_pylist(), names)
        columns = [pc.replace_with_mask(c, mask, s) for c, s in zip(columns, slow)]
    return columns


def _read_each(lines: list[str], names: tuple[str, ...]) -> list[pa.Array]:
    tokens = re.compile(TOKEN_PATTERN).findall
    # The first token of a name counts, so it is put in last.
    rows = [dict(reversed(tokens(line))) for line in lines]
    return [pa.array([row.get(name) or None for row in rows], pa.string()) for name in names]


def _read_even(lines: pa.Array, names: tuple[str, ...]) -> tuple[list[pa.Array], np.ndarray]:
    """The columns of lines with an even number of quotes, and which lines must be read one by one."""
    # With a space before each line, every token follows a space and ends before one.
    spaced = pc.binary_join_element_wise("", lines, " ")
    starts = np.frombuffer(spaced.buffers()[1], np.int32, len(lines) + 1, spaced.offset * 4)
    data = np.frombuffer(spaced.buffers()[2], np.uint8)[:starts[-1]] if len(lines) else np.zeros(0, np.uint8)
    data = np.append(data, np.uint8(_SPACE))

    quotes = data == _QUOTE
    outside = np.cumsum(quotes, dtype=np.uint8) & 1 == 0
    spaces = np.flatnonzero((data == _SPACE) & outside)
    equals = np.flatnonzero((data == _EQUALS) & outside)
    token = np.searchsorted(spaces, equals)
    first = np.diff(token, prepend=-1) != 0
    first &= equals > spaces[token - 1] + 1
    token, equals = token[first], equals[first]
    keys, ends = spaces[token - 1] + 1, spaces[token]

    # A quote that opens anywhere but at the start of a value makes its line odd.
    opening = quotes & ~outside
    opening[equals + 1] = False
    odd = np.zeros(len(lines), bool)
    odd[np.searchsorted(starts, np.flatnonzero(opening), "right") - 1] = True

    closing = np.flatnonzero(quotes & outside)
    # Length and first character of a key rule out nearly all other names.
    kinds = (np.minimum(equals - keys, 255) << 8 | data[keys]).astype(np.uint16)
    columns = []
    for name in names:
        text = name.encode()
        found = np.flatnonzero(kinds == (len(text) << 8 | text[0]))
        for i, char in enumerate(text[1:], 1):
            found = found[data[keys[found] + i] == char]
        rows = np.searchsorted(starts, keys[found], "right") - 1
        once = np.diff(rows, prepend=-1) != 0
        found, rows = found[once], rows[once]
        begin, end = equals[found] + 1, ends[found]
        quoted = data[begin] == _QUOTE
        if quoted.any():
            begin[quoted] += 1
            end[quoted] = closing[np.searchsorted(closing, begin[quoted])]
        while (commas := ~quoted & (end > begin) & (data[end - 1] == _COMMA)).any():
            end[commas] -= 1
        columns.append(_texts(data, rows, begin, end - begin, len(lines)))
    return columns, odd


def _texts(data: np.ndarray, rows: np.ndarray, begin: np.ndarray, sizes: np.ndarray, n: int) -> pa.Array:
    """``n`` texts, null but for ``rows``, whose bytes start at ``begin`` in ``data``."""
    offsets = np.zeros(n + 1, np.int32)
    offsets[rows + 1] = sizes
    filled = pa.array(offsets[1:] > 0)
    np.cumsum(offsets, out=offsets)
    taken = np.arange(offsets[-1]) + np.repeat(begin - offsets[rows], sizes)
    return pa.Array.from_buffers(pa.string(), n, [filled.buffers()[1], pa.py_buffer(offsets), pa.py_buffer(data[taken])])
