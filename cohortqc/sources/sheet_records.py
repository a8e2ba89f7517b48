"""Parse a hand-edited TSV sheet into records, without letting stray quotes merge rows."""

import re
from collections import deque
from collections.abc import Iterable, Iterator

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_CONTENT_RE = re.compile(_QUOTED_CONTENT_PATTERN)
_OPEN_CELL_RE = re.compile(f'"{_QUOTED_CONTENT_PATTERN}')
_CELL_RE = re.compile(rf'"({_QUOTED_CONTENT_PATTERN})"(?=[\t\r\n])|[^\t\r\n]*')
_LINE_END_RE = re.compile(r"\r\n?|\n")


def parse_sheet_records(
    lines: Iterator[str], strict_quotes: bool = False
) -> Iterator[list[str]]:
    """Yield the cells of each record. Input lines keep their endings; LF is added if missing.

    A properly quoted cell may contain tabs and any number of line breaks, which are preserved. Any
    other quote is treated as a literal character. Unless ``strict_quotes`` is set, a pair of quotes
    is also treated as literal if every line it spans has as many cells as the header, since those
    lines look like separate rows.
    """
    terminated_lines = (
        line if line.endswith(("\r", "\n")) else f"{line}\n" for line in lines
    )
    pushback, n_tabs = deque(), None

    def iter_remaining_lines() -> Iterator[str]:
        return iter(
            lambda: pushback.popleft() if pushback else next(terminated_lines, None),
            None,
        )

    while first_line := next(iter_remaining_lines(), None):
        n_tabs = first_line.count("\t") if n_tabs is None else n_tabs
        buffer = [first_line]
        cells, n_lines = _parse_first_record(buffer, iter_remaining_lines())
        if (
            n_lines > 1
            and not strict_quotes
            and _all_match_tab_count(buffer[:n_lines], n_tabs)
        ):
            cells, n_lines = _parse_first_record([first_line], ())
        pushback.extendleft(reversed(buffer[n_lines:]))
        yield cells


def _parse_first_record(
    buffer: list[str], remaining_lines: Iterable[str]
) -> tuple[list[str], int]:
    """Return the cells and line count of the record that starts on the single line in ``buffer``.

    Any ``remaining_lines`` consumed while looking for a closing quote are appended to ``buffer``.
    """
    text, cells, start = buffer[0], [], 0
    if '"' not in text:
        stripped = text.rstrip("\r\n")
        return stripped.split("\t") if stripped else [], 1
    while True:
        if _OPEN_CELL_RE.fullmatch(text, start):
            for line in remaining_lines:
                buffer.append(line)
                if not _QUOTED_CONTENT_RE.fullmatch(line):
                    break
            text = "".join(buffer)
        cell_match = _CELL_RE.match(text, start)
        cells.append(
            cell_match[0] if cell_match[1] is None else cell_match[1].replace('""', '"')
        )
        start = cell_match.end() + 1
        if text[cell_match.end()] != "\t":
            return cells, len(_LINE_END_RE.findall(text, 0, start))


def _all_match_tab_count(lines: list[str], n_tabs: int) -> bool:
    return all(line.count("\t") == n_tabs for line in lines if line.rstrip("\r\n"))
