"""SQL dump text: the monthly report's scan, full tuple parsing, round trips and reconciliation."""

from __future__ import annotations

import datetime as dt
import pathlib

import pytest
from commitscope.schemas import DUMP_COLUMN_ORDER

# Made-up dump lines covering escapes, commas and parentheses inside strings,
# the text 'NULL', a tuple missing its last field and an impossible date.
LINES = [
    "INSERT INTO `commit_log` VALUES (1,10,1,'bug','a','2023-01-05',1,2,3);",
    "INSERT INTO `commit_log` VALUES (2,10,1,'bug','b, c','2023-01-20',1,2,3),(3,11,1,'feat','it\\'s),(','2023-02-01',4,5,6);",
    "INSERT INTO `commit_log` VALUES (4,11,1,'feat','d','2023-03-01 10:00:00',1,1,1);",
    "INSERT INTO `commit_log` VALUES (5,11,1,NULL,'NULL','2023-03-02 10:00:00',1,1,1),(6,11,1,'bug','e','2023-04-09',1,1);",
    "INSERT INTO `commit_log` VALUES (7,1,1,'x','back\\\\slash\\nnew line','2023-02-30',1,1,1);",
    "INSERT INTO `other_table` VALUES (8,10,1,'x','y','2023-05-01');",
    "-- INSERT INTO `commit_log` VALUES (9,1,1,'x','comment','2023-05-01',1,1,1);",
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(
        [("f.sql", i + 1, t) for i, t in enumerate(LINES)], "dump_file string, line_no bigint, text string"
    )


def _first_date_only_pair(text: str) -> tuple[str, str] | None:
    """The scan by its rule: the first number that opens a tuple and has a comma after it is the id; the first
    date-only literal that at least four more commas precede is the date."""
    digits = "0123456789"
    start = text.find("INSERT INTO `commit_log`")
    at = text.find("(", start) if start >= 0 else -1
    while at >= 0:
        end = at + 1
        while end < len(text) and text[end] in digits:
            end += 1
        if end > at + 1 and text[end : end + 1] == ",":
            break
        at = text.find("(", at + 1)
    if at < 0:
        return None
    comma = end
    for _ in range(4):
        comma = text.find(",", comma + 1)
        if comma < 0:
            return None
    while comma >= 0:
        literal = text[comma + 1 : comma + 13]
        shape = "".join("0" if c in digits else c for c in literal)
        if shape == "'0000-00-00'":
            return text[at + 1 : end], literal[1:-1]
        comma = text.find(",", comma + 1)
    return None


def _python_tuples(body: str) -> list[list[str]]:
    """A character-level reader of ``(...),(...)`` used as an independent check."""
    out, i, n = [], 0, len(body)
    while i < n:
        if body[i] != "(":
            i += 1
            continue
        i += 1
        fields, cur, quoted = [], "", False
        while i < n:
            ch = body[i]
            if ch == "'":
                j = i + 1
                while j < n:
                    if body[j] == "\\":
                        j += 2
                    elif body[j] == "'" and j + 1 < n and body[j + 1] == "'":
                        j += 2
                    elif body[j] == "'":
                        break
                    else:
                        j += 1
                cur += body[i : j + 1]
                quoted = True
                i = j + 1
            elif ch == ",":
                fields.append(cur.strip())
                cur, quoted = "", False
                i += 1
            elif ch == ")":
                fields.append(cur.strip())
                i += 1
                break
            else:
                cur += ch
                i += 1
        out.append(fields)
    return out


def test_dump_columns_follow_the_declared_order():
    assert DUMP_COLUMN_ORDER[:3] == ("id", "author_id", "repository_id")
