"""A copy of the access log without the people in it, for use outside the team.

Clients become pseudonyms made with a secret key (HMAC-SHA-256), so trying every
address doesn't undo them. The text before the request time goes, and with it
the user names. Addresses in what is left become ``*``.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import columns as C
from loglens.operators._lines import project_lines
from loglens.scratch import small_partitions


def pseudonym(value: Column, secret: str) -> Column:
    """The HMAC-SHA-256 of a text as lowercase hex.

    The key is derived from ``secret`` and stands in the query plan, so guard
    event logs and plans as you guard the secret.
    """
    key = sha256(secret.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def shared_content(line: Column | str) -> Column:
    """The line from the first ``[`` or ``"`` after a space on, with every dotted quad as ``*``."""
    tail = F.regexp_extract(line, r'(?s) ([\["].*)\z', 1)
    return F.regexp_replace(tail, C.DOTTED_QUAD_PATTERN, "*")


def write_shared_log(lines: DataFrame, path: str, secret: str, col: str = "line",
                     line_key: Sequence[str] = ("log_file", "line_no")) -> None:
    """Write ``client_id`` and ``content`` of every distinct line, blank ones too, to a table at ``path`` (must not exist)."""
    if not secret:
        raise ValueError("pseudonyms need a secret")
    columns = {"client_id": pseudonym(C.client_field(col), secret), "content": shared_content(col)}
    with small_partitions(lines.sparkSession):
        project_lines(lines, line_key, columns, keep_key=True).write.parquet(path)
