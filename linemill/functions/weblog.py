"""Access-log lines: ``ip ident user [dd/Mon/yyyy:HH:MM:SS +zzzz] "METHOD path protocol" status bytes ...``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Well-formed access-log line; fields hold no spaces. Groups: 1 ip, 2 ident, 3 user, 4 time,
# 5 method, 6 path, 7 protocol, 8 status, 9 bytes. (?s) lets the free tail hold any character.
ACCESS_LINE = (
    r'(?s)^([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] '
    r'"([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([^ ]+).*\z'
)
# The same shape with the byte count restricted to digits or '-'.
ACCESS_LINE_STRICT_BYTES = (
    r'(?s)^([^ ]+) ([^ ]+) ([^ ]+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] '
    r'"([^ ]+) ([^ ]+) ([^ ]+)" ([0-9]{3}) ([0-9]+|-).*\z'
)
# What follows the status when the line ends in a referer and an agent, its two groups.
REFERER_AND_AGENT = r'(?s)^(?:[0-9]+|-) "([^"]*)" "([^"]*)"\z'
GROUPS = {"ip": 1, "time": 4, "method": 5, "path": 6, "protocol": 7, "status": 8, "bytes": 9}
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def well_formed(line: Column, pattern: str = ACCESS_LINE) -> Column:
    return line.rlike(pattern)


def part(line: Column, name: str, pattern: str = ACCESS_LINE) -> Column:
    """One field of a well-formed line by regular expression (empty when not well-formed)."""
    return F.regexp_extract(line, pattern, GROUPS[name])


def tokens(line: Column) -> Column:
    """The first ten space-separated pieces of a line, the rest left in an eleventh.

    On a line already known to be well-formed these are exactly ip, ident, user,
    ``[dd/Mon/yyyy:HH:MM:SS``, ``+zzzz]``, ``"METHOD``, path, ``protocol"``, status and bytes,
    because no field holds a space; one split is much cheaper than a regex per field.
    """
    return F.split(line, " ", 11)


def token_ip(t: Column) -> Column:
    return t[0]


def token_path(t: Column) -> Column:
    return t[6]


def token_status(t: Column) -> Column:
    return t[8]


def token_time(t: Column) -> Column:
    """The request time as an absolute TIMESTAMP (offset applied), NULL if it is no date."""
    text = F.concat(F.substring(t[3], 2, 20), F.lit(" "), F.substring(t[4], 1, 5))
    return F.try_to_timestamp(text, F.lit(TIME_FORMAT))


def request_time(line: Column) -> Column:
    """The bracketed time of a well-formed line as an absolute TIMESTAMP, NULL if it is no date."""
    return token_time(tokens(line))


def hour_start(ts: Column) -> Column:
    """``ts`` truncated to the hour in UTC, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
