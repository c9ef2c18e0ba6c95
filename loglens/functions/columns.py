"""Column expressions that cut raw text and log lines into keys.

Every expression here is a built-in Spark SQL expression, so it runs inside
whole-stage code generation with no Python in the loop. Each job keeps its own
rule for reading a line: the three client keys, for instance, agree only on
clean IPv4 lines, and the jobs are meant to disagree on dirty ones.

Conventions:

* A *word* is a maximal run of ASCII letters, digits and ``_``. Every other
  character separates words, so ``don't`` is ``don`` and ``t`` and ``café`` is
  ``caf``.
* *Fields* are the line with its trailing spaces removed, split at every single
  space. A double space gives an empty field and shifts the later ones.
* A value a line does not have is NULL; callers filter on it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = "[A-Za-z0-9_]+"
NON_WORD = "[^A-Za-z0-9_]"
DOTTED_QUAD_PATTERN = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"

# Month names as they appear in access-log timestamps, January first. The
# match is exact and case-sensitive.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
               "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- words


def words(line: Column | str) -> Column:
    """Array of the words of ``line``, left to right."""
    return F.regexp_extract_all(_col(line), F.lit(WORD_PATTERN), 0)


def word_total(line: Column | str) -> Column:
    """Number of words in ``line``."""
    return F.size(words(line))


def first_four_words(line: Column | str) -> Column:
    """The first four words joined with ``.``; NULL for lines with fewer.

    The words are not validated: a host name line gives a key such as
    ``c12.dyn0.example.net`` and an IPv6 line ``2001.db8.0.2a``. One anchored
    regex match reads only the start of the line, however long it is.
    """
    prefix = F.regexp_extract(
        _col(line),
        f"^{NON_WORD}*((?:{WORD_PATTERN}{NON_WORD}+){{3}}{WORD_PATTERN})",
        1,
    )
    return F.when(prefix != "", F.regexp_replace(prefix, f"{NON_WORD}+", "."))


def second_last_word(line: Column | str) -> Column:
    """The second-to-last word, NULL for lines with fewer than two words.

    This is how the status jobs read the status code, and the reading is kept
    where it misleads: ``... 304 -`` gives ``1`` (from ``HTTP/1.1``) and a line
    that ends in a quoted user agent gives a word of the agent. Words are
    ASCII, so matching from the start of the reversed line finds the same word
    with one anchored pass instead of collecting every word.
    """
    found = F.regexp_extract(
        F.reverse(_col(line)),
        f"^{NON_WORD}*{WORD_PATTERN}{NON_WORD}+({WORD_PATTERN})",
        1,
    )
    return F.when(found != "", F.reverse(found))


def last_dotted_quad(line: Column | str) -> Column:
    """The last dotted quad found scanning ``line`` left to right, or ``''``.

    Matches do not overlap and octets are not range-checked, so an address in
    the request target beats the client's and ``999.1.1.1`` passes.
    """
    found = F.regexp_extract_all(_col(line), F.lit(DOTTED_QUAD_PATTERN), 0)
    return F.coalesce(F.try_element_at(found, F.lit(-1)), F.lit(""))


# ---------------------------------------------------------------- fields


def fields(line: Column | str, first: int) -> Column:
    """The line's space-separated fields, exact for indexes below ``first``.

    The split stops after ``first`` fields, so a long tail (user agents, huge
    targets) is kept as one remainder instead of being cut into pieces nobody
    reads. ``size(fields(line, n)) >= n`` holds exactly when the full split
    has at least ``n`` fields.
    """
    return F.split(F.rtrim(_col(line)), " ", first + 1)


def field(line: Column | str, index: int) -> Column:
    """Field ``index`` (0-based), NULL when the line has fewer fields."""
    return F.get(fields(line, index + 1), index)


def client_field(line: Column | str) -> Column:
    """The text before the first space, or the whole line if it has none."""
    return F.substring_index(_col(line), " ", 1)


def date_parts(line: Column | str) -> Column:
    """Field 3 split at ``/``: ``[03``, ``Apr``, ``2021:04:20:11``."""
    return F.split(field(line, 3), "/")


def month_of(line: Column | str) -> Column:
    """Month of the year, 1 to 12, from the logged local month name.

    Read from the second part of field 3 split at ``/``. Lower- or upper-case
    names, ``-`` and short lines give NULL. Years and zones are ignored.
    """
    name = F.get(date_parts(line), 1)
    position = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), name)
    return F.nullif(position, F.lit(0)).cast("int")


def month_number(name: Column) -> Column:
    """Month number 1 to 12 for an exact month name, else NULL."""
    position = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), name)
    return F.nullif(position, F.lit(0)).cast("int")


def hour_of(line: Column | str) -> Column:
    """Hour of the day, 0 to 23, from the logged local clock.

    Characters 6 and 7 (1-based) of the third date part, which must read
    ``00`` to ``23``: hour ``24``, short parts and missing times give NULL.
    The month is not checked.
    """
    text = F.substring(F.get(date_parts(line), 2), 6, 2)
    return F.when(text.rlike("^([01][0-9]|2[0-3])$"), text.cast("int"))


def year_of(line: Column | str) -> Column:
    """The logged year: the first four characters of the third date part,
    when they are all ASCII digits."""
    text = F.substring(F.get(date_parts(line), 2), 1, 4)
    return F.when(text.rlike("^[0-9]{4}$"), text.cast("int"))


def _after_first_char(value: Column) -> Column:
    return F.when(F.length(value) > 2, F.substring(value, 2, 2147483647)).otherwise(F.lit(""))


def record_fields(line: Column | str) -> dict[str, Column]:
    """The four strings of a log document, valid only for lines with at least
    seven fields (see :func:`has_record`).

    ``reqTime`` is field 3 and ``reqMethod`` field 5, each without its first
    character (``[`` and ``"``), or ``''`` when the field has two characters or
    fewer. ``reqURI`` is field 6 as written.
    """
    parts = fields(line, 7)
    return {
        "ip": F.get(parts, 0),
        "reqTime": _after_first_char(F.get(parts, 3)),
        "reqMethod": _after_first_char(F.get(parts, 5)),
        "reqURI": F.get(parts, 6),
    }


def has_record(line: Column | str) -> Column:
    """True when the line has the seven fields a log document needs."""
    return F.size(fields(line, 7)) >= 7


# ------------------------------------------------- lines a job cannot read
#
# Lines on which the bucket, status and record jobs have no answer at all (as
# opposed to an answer they filter out). Jobs drop them by default; with
# ``on_malformed="fail"`` they stop with an error that names the line.


def unreadable_status(line: Column | str) -> Column:
    """Fewer than two words: there is no second-to-last word."""
    return second_last_word(line).isNull()


def unreadable_date(line: Column | str) -> Column:
    """Fewer than four fields; a non-empty line of spaces alone has none and
    is simply skipped."""
    c = _col(line)
    spaces_only = (c != "") & (F.rtrim(c) == "")
    return (F.size(fields(c, 4)) < 4) & ~spaces_only


def unreadable_hour(line: Column | str) -> Column:
    """No date to read an hour from, exactly two date parts, a third part
    under 7 characters, or hour ``24``, which has no bucket."""
    parts = date_parts(line)
    third = F.get(parts, 2)
    return (unreadable_date(line) | (F.size(parts) == 2)
            | ((F.size(parts) >= 3) & (F.length(third) < 7))
            | (F.substring(third, 6, 2) == "24"))


def unreadable_record(line: Column | str) -> Column:
    """Fewer than the seven fields a log document needs."""
    return ~has_record(line)


#: How the error of a job that a malformed line stops begins; the line follows.
MALFORMED = "malformed log line: "


def guard(malformed: Column, line: Column | str, on_malformed: str) -> Column | None:
    """Filter condition that stops the job on a malformed line when
    ``on_malformed`` is ``"fail"``; None when such lines are just dropped."""
    if on_malformed == "drop":
        return None
    if on_malformed != "fail":
        raise ValueError("on_malformed must be 'drop' or 'fail'")
    error = F.raise_error(F.concat(F.lit(MALFORMED), _col(line)))
    return F.when(malformed, error.cast("boolean")).otherwise(F.lit(True))


# ------------------------------------------------------- quoted request


def request_target(line: Column | str) -> Column:
    """Second space-separated piece of the quoted request, else NULL.

    The request is the text between the first and second ``"`` (to the end if
    there is no second), with trailing spaces removed.
    """
    request = F.get(F.split(_col(line), '"', 3), 1)
    return F.get(F.split(F.rtrim(request), " ", 3), 1)


def image_class(target: Column) -> Column:
    """``jpg``, ``gif`` or ``other`` for a request target; NULL stays NULL.

    The target is lower-cased first, so ``.JPG`` is jpg, while ``.jpeg``,
    ``.png`` and ``a.jpg?v=2`` are other.
    """
    low = F.lower(target)
    return (F.when(low.endswith(".jpg"), F.lit("jpg"))
            .when(low.endswith(".gif"), F.lit("gif"))
            .when(low.isNotNull(), F.lit("other")))


def _after_request(line: Column | str) -> Column:
    """Tokens of the text after the quoted request: status first, then size."""
    rest = F.get(F.split(_col(line), '"', 4), 2)
    return F.split(F.trim(rest), " ", 3)


def response_status(line: Column | str) -> Column:
    """Three-digit status read right after the quoted request, as an int."""
    token = F.get(_after_request(line), 0)
    return F.when(token.rlike("^[0-9]{3}$"), token.cast("int"))


def response_size(line: Column | str) -> Column:
    """Response size after the status, when it is all ASCII digits."""
    token = F.get(_after_request(line), 1)
    return F.when(token.rlike("^[0-9]+$"), token.try_cast("bigint"))


# ------------------------------------------------ combined-format fields

# A double-quoted field, in which a backslash escapes the next character.
# The quantifiers are possessive: Java's regex engine recurses once per
# repetition of an alternation, and possessive runs keep that depth to the
# number of escapes instead of the number of characters (targets can be
# thousands of characters long).
QUOTED_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def quoted_fields(line: Column | str) -> Column:
    """Contents of the line's quoted fields, escapes kept: request, then, in
    the combined format, referrer and user agent."""
    return F.regexp_extract_all(_col(line), F.lit(QUOTED_PATTERN), 1)


def referrer_host(line: Column | str) -> Column:
    """Lower-cased host of the referrer URL (second quoted field); NULL when
    there is no referrer or it is not an absolute URL (``-``)."""
    referrer = F.get(quoted_fields(line), 1)
    host = F.regexp_extract(referrer, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/:?#]+)", 1)
    return F.when(host != "", F.lower(host))


def agent_product(line: Column | str) -> Column:
    """First product token of the user agent (third quoted field), the text
    before the first ``/`` or space: ``Mozilla/5.0 (...)`` gives ``Mozilla``.
    NULL when there is no agent or it is ``-``."""
    agent = F.get(quoted_fields(line), 2)
    token = F.regexp_extract(agent, r"^([^/ ]+)", 1)
    return F.when((token != "") & (agent != "-"), token)


# ----------------------------------------------------------------- time

_STAMP = (r"^\[([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):"
          r"([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$")
_ZONE = r"^([+-])([0-9]{2})([0-9]{2})\]$"


def logged_date(line: Column | str) -> Column:
    """Local calendar date of the request, clock and zone ignored.

    Field 3 must start with ``[dd/Mon/yyyy:`` and name a real date; hour
    ``24`` therefore still counts for its date.
    """
    f3 = field(line, 3)
    ok = f3.rlike(r"^\[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:")
    stamp = F.try_make_timestamp_ntz(
        F.substring(f3, 9, 4).cast("int"), month_number(F.substring(f3, 5, 3)),
        F.substring(f3, 2, 2).cast("int"), F.lit(0), F.lit(0), F.lit(0))
    return F.when(ok, F.to_date(stamp))


def request_epoch_seconds(line: Column | str) -> Column:
    """The request instant in seconds since the epoch, UTC.

    Field 3 must be exactly ``[dd/Mon/yyyy:HH:mm:ss`` (month name exact, real
    date, clock in range) and field 4 a sign, four digits and ``]``. The local
    time minus the offset is the instant, so the result does not depend on the
    session time zone. One regex validates each field; the fixed-width parts
    are then read by position.
    """
    parts = fields(line, 5)
    return _utc_seconds(F.get(parts, 3), F.get(parts, 4))


def _utc_seconds(f3: Column, f4: Column) -> Column:
    """The instant of ``[dd/Mon/yyyy:HH:mm:ss`` and ``+hhmm]``; NULL if they are no such time."""
    ok = f3.rlike(_STAMP) & f4.rlike(_ZONE)

    def part(start: int, length: int) -> Column:
        return F.substring(f3, start, length).cast("int")

    local = F.try_make_timestamp(part(9, 4), month_number(F.substring(f3, 5, 3)), part(2, 2),
                                 part(14, 2), part(17, 2), part(20, 2), F.lit("UTC"))
    sign = F.when(F.substring(f4, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset = sign * (F.substring(f4, 2, 2).cast("int") * 3600 + F.substring(f4, 4, 2).cast("int") * 60)
    return F.when(ok, F.unix_seconds(local) - offset)


def utc_date(epoch: Column) -> Column:
    """UTC calendar date of an instant in epoch seconds, whatever the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(epoch / 86400).cast("int"))


# ----------------------------------------------------------- whole lines

# A whole line: client, ident, user, time and zone or "- -", request, status,
# size and, in the combined format, referrer and user agent.
_ENTRY = (r"(?s)^([^ ]++) ++([^ ]++) ++([^ ]++) ++(?:(\[[^ ]++) ([^ ]++)|- -) ++" + f"({QUOTED_PATTERN})"
          r" ++([0-9]{3}) ++([0-9]{1,18}|-)" + f"(?: ++({QUOTED_PATTERN}) ++({QUOTED_PATTERN}))?" + r"\z")
# The same parts, those without spaces first. The leading space is one that no parsed line has.
_PARTS = " $1 $3 $4 $5 $8 $9 $6 $10 $12"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it.

    Spark repeats an expression at each of its places inside a ``when``.
    """
    return F.get(F.transform(F.array(value), use), 0)


def log_entry(line: Column | str) -> Column:
    """The typed fields of a log line as a struct; NULL unless the whole line follows the format.

    Fields are separated by one or more spaces, and trailing spaces don't count.
    Inside quotes a backslash and the character after it belong to the text and
    are kept as written. ``request_time`` is the logged time minus its zone
    offset. The request is cut at its first and last space; with fewer than two
    it has no ``method``, ``target`` or ``protocol``. A ``-`` reads as NULL.

    One match over the line brings its parts into a form that plain splits read.
    """
    text = F.rtrim(_col(line))

    def entry(parts: Column, found: Column) -> Column:
        request, referrer, agent = (F.get(found["quoted"], i) for i in range(3))
        first = F.instr(request, " ")
        last = F.length(request) - F.instr(F.reverse(request), " ") + 1
        cut = (first > 0) & (last > first)
        fields = F.struct(
            F.get(parts, 1).alias("client"), F.nullif(F.get(parts, 2), F.lit("-")).alias("auth_user"),
            F.timestamp_seconds(found["instant"]).alias("request_time"),
            F.when(cut, F.substring(request, F.lit(1), first - 1)).alias("method"),
            F.when(cut, F.substring(request, first + 1, last - first - 1)).alias("target"),
            F.when(cut, F.substring(request, last + 1, F.length(request))).alias("protocol"),
            F.get(parts, 5).try_cast("int").alias("status"), F.get(parts, 6).try_cast("bigint").alias("bytes"),
            F.nullif(referrer, F.lit("-")).alias("referrer"), F.nullif(agent, F.lit("-")).alias("user_agent"))
        return F.when((F.get(parts, 3) == "") | found["instant"].isNotNull(), fields)

    def read(parts: Column) -> Column:
        found = F.struct(_utc_seconds(F.get(parts, 3), F.get(parts, 4)).alias("instant"),
                         F.regexp_extract_all(F.get(parts, 7), F.lit(QUOTED_PATTERN), 1).alias("quoted"))
        return _once(found, lambda f: entry(parts, f))

    return _once(F.regexp_replace(text, _ENTRY, _PARTS),
                 lambda ordered: F.when(ordered != text, _once(F.split(ordered, " ", 8), read)))


# -------------------------------------------------------------- address


def ipv4_octets(address: Column) -> Column:
    """Array of four int octets when ``address`` is a dotted-decimal IPv4
    address (1 to 3 ASCII digits per octet, each 0 to 255), else NULL."""
    pattern = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$"
    octets = [F.regexp_extract(address, pattern, i).cast("int") for i in range(1, 5)]
    valid = address.rlike(pattern)
    for o in octets:
        valid = valid & (o <= 255)
    return F.when(valid, F.array(*octets))
