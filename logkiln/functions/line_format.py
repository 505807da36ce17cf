"""Expressions that parse combined-format access-log lines and dates in rotated file names.

``FIELD_PATTERNS`` defines the fields. Regex matching dominates parsing time, so a fast path first
extracts each field from its position in a well-formed line. That value is used only if it is
guaranteed to equal the pattern's first match; otherwise parsing falls back to the regex.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    element_at,
    find_in_set,
    get,
    left,
    length,
    lit,
    md5,
    octet_length,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    timestamp_add,
    when,
)

from logkiln.functions.text import (
    ascii_lower,
    byte_substring,
    is_word,
    null_if_empty,
    parse_unsigned,
)

# The fields of the combined log format. Each is the capture group of its pattern's first match,
# so the intact fields of a malformed line can still be extracted.
FIELD_PATTERNS = {
    "remote_ip": r"^(\S+)",
    "time": r"\[([^\]]+)\]",
    "method": r'"([A-Z]+) ',
    "path": r'"[A-Z]+ (\S+)',
    "status": r'" (\d{3}) ',
    "bytes": r'" \d{3} (\d+)',
    "referer": r'" \d{3} \S+ "([^"]*)"',
    "user_agent": r'"([^"]*)"\s*\z',
}

# Length bounds for parse candidates: the lower is exclusive, the upper inclusive.
SHORT_LINE_CHARS = 10
MAX_LINE_BYTES = 10_000_000

# Rotated files are named access.log-YYYYMMDD, plus .gz once they are compressed.
FILE_PREFIX = "access.log-"
GZIP_SUFFIX = ".gz"
DATED_FILE_PATTERN = r"access\.log-[0-9]{8}(?:\.gz)?"

_FILE_NAME_LAYOUT = f"{FILE_PREFIX}YYYYMMDD"
_TIME_LAYOUT = "dd/MMM/yyyy:HH:mm:ss +hhmm"
_TIME_PATTERN = r"^\d\d/\w\w\w/\d\d\d\d:\d\d:\d\d:\d\d [+-](?:[01]\d|2[0-3])[0-5]\d\z"
_MONTHS = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"
_COMMON_METHODS = ("GET", "POST", "HEAD", "PUT", "PATCH", "DELETE", "OPTIONS")
_MAX_BYTES_PER_CHAR = 4
_LONG_LINE_BYTES = 1_000


def _extract_fixed_width_fields(
    text: Column, layout: str, *placeholders: str
) -> list[Column]:
    """Extract the substring of ``text`` at each placeholder's position in a fixed-width layout."""
    return [
        byte_substring(text, layout.index(name), len(name)) for name in placeholders
    ]


def parse_file_date(file_name: Column) -> Column:
    """Parse the date in a rotated file name. Return null for other names and invalid dates."""
    date = concat_ws(
        "-",
        *_extract_fixed_width_fields(file_name, _FILE_NAME_LAYOUT, "YYYY", "MM", "DD"),
    )
    return when(file_name.rlike(rf"^{DATED_FILE_PATTERN}\z"), date.try_cast("date"))


def is_parse_candidate(line: Column) -> Column:
    """Test whether a line is within the length bounds for parsing. The result is never null."""
    byte_length = octet_length(line)
    # Check the byte length first to avoid counting characters for most lines.
    is_long_enough = (byte_length > _MAX_BYTES_PER_CHAR * SHORT_LINE_CHARS) | (
        length(line) > SHORT_LINE_CHARS
    )
    return line.isNotNull() & is_long_enough & (byte_length <= MAX_LINE_BYTES)


def field(line: Column, name: str) -> Column:
    """Extract a field using ``FIELD_PATTERNS``. Return an empty string if there is no match."""
    return regexp_extract(line, FIELD_PATTERNS[name], 1)


def extract_time_text(line: Column) -> Column:
    """Extract the first bracketed text in a line, or an empty string if there is none.

    No match can extend past the last ``]``. Long lines are truncated there before matching,
    because many unclosed ``[`` characters would make the regex take quadratic time.
    """
    width = len(_TIME_LAYOUT)
    after_bracket = byte_substring(
        line, octet_length(substring_index(line, "[", 1)) + 1, width + 1
    )
    candidate = byte_substring(after_bracket, 0, width)
    truncated = left(line, length(line) - length(substring_index(line, "]", -1)))
    regex_input = when(octet_length(line) > _LONG_LINE_BYTES, truncated).otherwise(line)
    return when(
        after_bracket.endswith("]") & ~candidate.contains("]"), candidate
    ).otherwise(field(regex_input, "time"))


def zero_pad_time(time_text: Column) -> Column:
    """Zero-pad the day, hour, minute and second of a log timestamp to two digits."""
    padded_time = regexp_replace(time_text, r"(?<![^:])(\d)(?=[/: ])", "0$1")
    return when(octet_length(time_text) < len(_TIME_LAYOUT), padded_time).otherwise(
        time_text
    )


def parse_utc_timestamp(padded_time: Column) -> Column:
    """Parse a zero-padded log timestamp and convert it to UTC. Return null if it is invalid.

    The text is rearranged into ISO order and cast. Unlike parsing with a format string, this
    doesn't depend on the session's parser policy or time zone.
    """
    year, month, day, time_of_day, offset = _extract_fixed_width_fields(
        padded_time, _TIME_LAYOUT, "yyyy", "MMM", "dd", "HH:mm:ss", "+hhmm"
    )
    date = concat_ws("-", year, _month_number(month).cast("string"), day)
    local_ts = concat_ws(" ", date, time_of_day).try_cast("timestamp_ntz")
    offset = offset.try_cast("int")
    offset_minutes = (offset / 100).cast("int") * 60 + offset % 100
    utc_ts = when(offset == 0, local_ts).otherwise(
        timestamp_add("MINUTE", -offset_minutes, local_ts)
    )
    return when(padded_time.rlike(_TIME_PATTERN), utc_ts)


def null_if_year_out_of_range(ts: Column) -> Column:
    """Return ``ts`` if its year is in the representable range of 1 to 9999, otherwise null."""
    return when(ts.between("0001-01-01 00:00:00", "9999-12-31 23:59:59"), ts)


def _month_number(name: Column) -> Column:
    """Map a case-insensitive English month abbreviation to 1-12, or to 0 if it is unknown."""
    exact_match = find_in_set(name, lit(_MONTHS))
    case_insensitive_match = find_in_set(ascii_lower(name), lit(_MONTHS.lower()))
    return when(exact_match > 0, exact_match).otherwise(case_insensitive_match)


def split_on_quotes(line: Column) -> Column:
    return split(line, '"')


def parse_request_fields(line: Column, parts: Column) -> dict[str, Column]:
    """Parse typed request columns, except ``ts``, from a line and its ``split_on_quotes`` parts."""
    fast_path_fields = _parse_standard_fields(line, parts)

    def extract_text(name: str) -> Column:
        return coalesce(fast_path_fields[name], field(line, name))

    def extract_number(name: str) -> Column:
        return coalesce(
            fast_path_fields[name], null_if_empty(field(line, name)).try_cast("bigint")
        )

    return {
        "remote_ip": extract_text("remote_ip"),
        "method": extract_text("method"),
        "path": extract_text("path"),
        "status": extract_number("status").cast("smallint"),
        "bytes": extract_number("bytes"),
        "user_agent": null_if_empty(extract_text("user_agent")),
        "line_hash": md5(line),
    }


def _parse_standard_fields(line: Column, parts: Column) -> dict[str, Column]:
    """Extract fields by position, returning null for any that need the regex fallback.

    The expected layout is ``address ... "method path protocol" status size ... "agent"``.
    """
    remote_ip = substring_index(line, " ", 1)
    request = get(parts, 1)
    response = get(parts, 2)

    method = substring_index(request, " ", 1)
    after_method = byte_substring(request, octet_length(method) + 1, MAX_LINE_BYTES)
    path = substring_index(after_method, " ", 1)
    has_request = method.isin(*_COMMON_METHODS) & is_word(path) & (path != after_method)

    status = byte_substring(response, 1, 3)
    size = byte_substring(response, 5, MAX_LINE_BYTES)
    # A request field with a leading space could itself match the status pattern.
    has_status = (
        ~request.startswith(" ")
        & response.startswith(concat(lit(" "), status, lit(" ")))
        & (parse_unsigned(status) >= 100)
    )
    return {
        "remote_ip": when(is_word(remote_ip), remote_ip),
        "method": when(has_request, method),
        "path": when(has_request, path),
        "status": when(has_status, parse_unsigned(status)),
        "bytes": when(has_status, parse_unsigned(size)),
        "user_agent": when(
            response.isNotNull() & line.endswith('"'), element_at(parts, -2)
        ),
    }
