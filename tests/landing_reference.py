"""A straightforward single-process reading of landed review files, used to
check the distributed parser: Python's csv module over each file's whole text."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

NULL_TOKENS = {"NULL", "null", "NA", ""}
TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2}):(\d{2}))?")
INT = re.compile(r"^\s*[+-]?[0-9]+\s*")


def _ts(text):
    if text is None:
        return True, None
    m = TS.fullmatch(text)
    if not m:
        return False, None
    parts = [int(p) if p else 0 for p in m.groups()]
    try:
        return True, dt.datetime(*parts)
    except ValueError:
        return False, None


def parse(lines: list[tuple[str, int, str]], table: str = "order_reviews"):
    """(accepted rows, rejects) from (file_name, line_number, line) triples."""
    files: dict[str, list[tuple[int, str]]] = {}
    for name, num, line in lines:
        if name.rsplit("/", 1)[-1].startswith(table):
            files.setdefault(name, []).append((num, line))
    texts = {}
    for name, rows in files.items():
        rows.sort()
        text = "\n".join(line[:-1] if line.endswith("\r") else line for _, line in rows)
        texts[name] = text[1:] if text.startswith("﻿") else text
    seen, accepted, rejected = {}, [], []
    for name in sorted(texts):
        if texts[name] in seen:
            continue
        seen[texts[name]] = name
        reader = csv.reader(io.StringIO(texts[name], newline=""))
        first = True
        while True:
            start = reader.line_num + 1
            try:
                rec = next(reader)
            except StopIteration:
                break
            if first:
                first = False
                continue
            if not rec:
                continue
            fields = [None if f in NULL_TOKENS else f for f in rec]
            if len(fields) != 7:
                rejected.append((name, start, "field_count"))
                continue
            score = fields[2]
            if score is not None and (not INT.fullmatch(score) or abs(int(score)) >= 2 ** 63):
                rejected.append((name, start, "bad_score"))
                continue
            ok1, created = _ts(fields[5])
            ok2, answered = _ts(fields[6])
            if not (ok1 and ok2):
                rejected.append((name, start, "bad_timestamp"))
                continue
            accepted.append((fields[0], fields[1], None if score is None else int(score), fields[3], fields[4],
                             created, answered))
    return accepted, rejected
